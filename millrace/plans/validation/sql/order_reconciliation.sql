-- The orders whose lines or completed payments do not add up to their amount.
WITH lines AS (
    SELECT order_id, sum(total_price)::DECIMAL(20, 2) AS lines_amount
    FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id
), newest AS (
    SELECT * FROM payment_versions
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY payload_id DESC) = 1
), paid AS (
    SELECT order_id, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS paid_amount
    FROM newest WHERE status = 'completed' AND order_id IS NOT NULL GROUP BY order_id
)
SELECT order_id, total_amount, lines_amount, paid_amount,
    concat_ws(',',
        CASE WHEN total_amount IS NULL THEN 'unknown_order' END,
        CASE WHEN lines_amount IS NULL THEN 'no_lines' END,
        CASE WHEN lines_amount <> total_amount THEN 'lines_differ' END,
        CASE WHEN paid_amount < total_amount THEN 'underpaid' END,
        CASE WHEN paid_amount > total_amount THEN 'overpaid' END
    ) AS findings
FROM current_orders
FULL JOIN lines USING (order_id)
FULL JOIN paid USING (order_id)
WHERE findings <> ''
