-- Each product's sum, mean and number of amounts per status.
WITH cents AS (
    SELECT product_id, status, try_cast(amount::TEXT AS DECIMAL(14, 2)) AS amount
    FROM orders_raw
    WHERE product_id IS NOT NULL AND status IN ('cancelled', 'completed', 'pending', 'shipped')
)
SELECT product_id, coalesce(COLUMNS(* EXCLUDE (product_id)), 0)
FROM (
    PIVOT cents ON status IN ('cancelled', 'completed', 'pending', 'shipped')
    USING sum(amount)::DECIMAL(24, 2) AS "sum", avg(amount) AS mean, count(amount) AS "count"
)
