-- The order rows of known customers with a non-negative amount, and whether their dates fit.
WITH filled AS (
    SELECT * REPLACE (
        coalesce(amount, avg(amount) OVER ()) AS amount,
        lower(regexp_replace(status, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS status
    )
    FROM order_file
)
SELECT line_no, order_id, customer_id, amount,
    if(status IN ('pending', 'shipped', 'completed', 'cancelled'), status, 'unknown') AS status,
    order_date, delivery_date,
    coalesce(
        order_date <= DATE '2025-06-30' AND (delivery_date IS NULL OR delivery_date > order_date),
        false
    ) AS is_valid
FROM filled
WHERE (amount < 0) IS NOT TRUE AND customer_id IN (SELECT customer_id FROM customers_raw)
