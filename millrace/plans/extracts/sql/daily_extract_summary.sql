-- The counts of one day's orders and of the past week's catalog entries.
WITH products AS (
    SELECT * FROM products_raw WHERE catalog_date BETWEEN DATE '2025-06-23' AND DATE '2025-06-30'
), sections AS (
    SELECT 'orders' AS section, 'all' AS category, count(*) AS records,
        coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS total_amount,
        coalesce(avg(total_amount), 0) AS avg_amount
    FROM current_orders WHERE order_date::DATE = DATE '2025-06-30'
    UNION ALL SELECT 'products', 'all', count(*), NULL, NULL FROM products
)
SELECT * FROM sections
UNION ALL SELECT 'total', 'all', sum(records)::BIGINT, NULL, NULL FROM sections
UNION ALL SELECT 'category', category, count(*), NULL, NULL
FROM products WHERE category IS NOT NULL GROUP BY category
