-- The complete rows of the order file, as monthly facts without their surrogate keys.
WITH typed AS (
    SELECT line_no, customer_id, order_date,
        try_cast(amount::TEXT AS DECIMAL(12, 2)) AS order_amount,
        product_id, quantity, status, strftime(order_date, '%Y-%m') AS order_month
    FROM order_file
)
SELECT * FROM typed WHERE COLUMNS(*) IS NOT NULL
