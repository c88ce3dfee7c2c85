-- The ten best customers and products, and all categories and countries, by revenue.
WITH entries AS (
    SELECT 'customer' AS board, customer_id AS entity_id, NULL::TEXT AS label, order_id, total_price
    FROM sold_lines
    UNION ALL SELECT 'product', product_id, NULL, order_id, total_price FROM sold_lines
    UNION ALL SELECT 'category', NULL, category, order_id, total_price
    FROM sold_lines LEFT JOIN current_products USING (product_id)
    UNION ALL SELECT 'country', NULL, country, order_id, total_price
    FROM sold_lines LEFT JOIN current_customers USING (customer_id)
)
SELECT board,
    row_number()
        OVER (PARTITION BY board ORDER BY sum(total_price) DESC, entity_id, label NULLS LAST)
        ::INT AS place,
    entity_id, label, sum(total_price)::DECIMAL(20, 2) AS revenue,
    count(DISTINCT order_id) AS order_count
FROM entries
GROUP BY board, entity_id, label
QUALIFY place <= 10 OR board IN ('category', 'country')
