-- The customer dump with unique codes and emails, and typed dates and numbers.
WITH stripped AS (
    SELECT row_no, nullif(regexp_replace(
        COLUMNS(* EXCLUDE (row_no, created_at)), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'
    ), '')
    FROM crm_customers
), by_code AS (
    SELECT * REPLACE (lower(email) AS email) FROM stripped WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_no) = 1
), by_email AS (
    SELECT *,
        list_transform([registration_date, last_purchase_date], lambda text: CASE
            WHEN regexp_full_match(text, '\d{4}\D\d\d\D\d\d|\d\d\D\d\d\D\d{4}')
                AND NOT contains(text, '0000')
            THEN try_strptime(text, ['%Y-%m-%d', '%d/%m/%Y', '%d.%m.%Y', '%Y/%m/%d'])::DATE
        END) AS dates,
        list_transform([total_purchases, age], lambda text:
            try_cast(regexp_extract(text, '^([+-]?\d+)(\.0+)?$', 1) AS INT)
        ) AS whole_numbers
    FROM by_code
    QUALIFY email IS NULL OR row_number() OVER (PARTITION BY email ORDER BY row_no) = 1
)
SELECT customer_id, first_name, last_name, email, phone,
    dates[1] AS registration_date, dates[2] AS last_purchase_date,
    whole_numbers[1] AS total_purchases,
    -- An exact half after an even digit is cut off; the cast rounds everything else.
    CASE WHEN regexp_full_match(total_amount_spent, '[+-]?\d+(\.\d+)?') THEN
        try_cast(regexp_replace(total_amount_spent, '(\.\d[02468])50*$', '\1') AS DECIMAL(10, 2))
    END AS total_amount_spent,
    whole_numbers[2] AS age, city, country
FROM by_email
