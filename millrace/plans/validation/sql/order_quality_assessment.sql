-- The raw order feed's completeness, uniqueness and validity in percent, and its counts of faults.
WITH feed AS (
    SELECT shop_orders.*, email FROM shop_orders LEFT JOIN current_customers USING (customer_id)
), counts AS (
    SELECT *, (SELECT count(*) FROM feed) AS total
    FROM (
        SELECT 'completeness' AS metric, name AS subject, value AS n
        FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM feed) ON COLUMNS(*))
        UNION ALL SELECT 'uniqueness', 'order_id', count(DISTINCT order_id) FROM feed
        UNION ALL SELECT 'uniqueness', 'customer_id', count(DISTINCT customer_id) FROM feed
        UNION ALL SELECT 'validity', 'total_amount', count(*) FROM feed WHERE total_amount > 0
        UNION ALL SELECT 'validity', 'email', count(*) FROM feed
        WHERE regexp_full_match(email, '[\pL\pN_.-]+@[\pL\pN_.-]+\.[\pL\pN_]+')
    )
)
SELECT metric, subject, coalesce(100 * n / nullif(total, 0), 0) AS metric_value FROM counts
UNION ALL SELECT 'null_values', subject, total - n FROM counts WHERE metric = 'completeness'
UNION ALL SELECT 'duplicates', 'order_id', count(*) - count(DISTINCT order_id) FROM feed
UNION ALL SELECT 'total_records', 'all', count(*) FROM feed
