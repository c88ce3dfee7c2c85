-- The orders that the last run sees and that no run has extracted.
SELECT order_id, customer_id, order_date, total_amount, created_at
FROM shop_orders
WHERE visible_at <= (SELECT max(run_time) FROM extract_runs)
    AND order_id NOT IN (SELECT order_id FROM orders_watermark_extract)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
    AND status <> 'cancelled'
