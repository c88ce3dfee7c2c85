-- The customers' versions as four quarterly loads saw them, without their surrogate keys.
WITH loads AS (
    SELECT range AS load_no, TIMESTAMP '2024-10-01' + to_months(3 * range) AS valid_from
    FROM range(4)
), staged AS (
    SELECT load_no, customer_id, first_name || ' ' || last_name AS customer_name, email, phone,
        address, city, country, valid_from
    FROM loads JOIN shop_customers ON last_updated < valid_from
    QUALIFY row_number() OVER (PARTITION BY load_no, customer_id ORDER BY last_updated DESC) = 1
), openings AS (
    SELECT *, to_json([customer_name, email, phone, address, city, country]) AS tracked FROM staged
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY customer_id ORDER BY load_no)
)
SELECT * EXCLUDE (load_no, tracked),
    lead(valid_from) OVER (PARTITION BY customer_id ORDER BY load_no) AS valid_to,
    valid_to IS NULL AS is_current
FROM openings
