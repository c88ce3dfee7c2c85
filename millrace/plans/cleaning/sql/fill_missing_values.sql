-- The order rows that have a customer, with each column's gaps filled in its own way.
WITH kept AS (SELECT * FROM order_file WHERE customer_id IS NOT NULL)
SELECT line_no, customer_id,
    coalesce(amount, avg(amount) OVER ()) AS amount,
    coalesce(price, median(price) OVER ()) AS price,
    coalesce(status, (
        SELECT status FROM kept WHERE status IS NOT NULL
        GROUP BY status ORDER BY count(*) DESC, status LIMIT 1
    )) AS status,
    coalesce(quantity, 1) AS quantity
FROM kept
