-- Rows and shares per status, amount class and quantity class; empty classes are listed too.
WITH labels AS (
    SELECT 'status' AS column_name, status AS label, 1 AS n FROM transform_orders
    UNION ALL SELECT 'amount', amount_category, 1 FROM transform_orders
    UNION ALL SELECT 'quantity', quantity_category, 1 FROM transform_orders
    UNION ALL SELECT 'amount', unnest(['small', 'medium', 'large', 'xlarge']), 0
    UNION ALL SELECT 'quantity', unnest(['single', 'few', 'many', 'bulk']), 0
)
SELECT column_name, label, sum(n)::BIGINT AS row_count,
    coalesce(sum(n) / nullif(sum(sum(n)) OVER (PARTITION BY column_name), 0), 0) AS share
FROM labels
WHERE label IS NOT NULL
GROUP BY column_name, label
