-- The distinct lines of the orders that have a date.
SELECT lines.*, customer_id, order_date, order_date::DATE AS order_day, status, payment_method
FROM (SELECT DISTINCT * FROM order_items) lines
JOIN current_orders USING (order_id)
WHERE order_date IS NOT NULL
