-- One row per dated transaction with a real price, with its total, month and size class.
WITH firsts AS (
    SELECT * REPLACE (if(isnan(price), NULL, price) AS price) FROM sales_raw
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY line_no) = 1
), filled AS (
    SELECT * REPLACE (coalesce(price, median(price) OVER ()) AS price) FROM firsts
)
SELECT transaction_id,
    regexp_replace(coalesce(customer_name, 'Guest'), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
        AS customer_name,
    lower(product_name) AS product_name, quantity, price, sale_date, payment_method, email,
    if(isnan(price * quantity), NULL, price * quantity) AS total,
    month(sale_date)::INT AS sale_month,
    CASE WHEN total < 0 THEN NULL WHEN total <= 100 THEN 'small' WHEN total <= 500 THEN 'medium'
        WHEN total <= 10000 THEN 'large' END AS amount_category
FROM filled
WHERE sale_date IS NOT NULL AND price >= 0.01
