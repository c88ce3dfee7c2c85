-- The delivered orders above 100 of the first half of 2025.
SELECT order_id, customer_id, order_date, total_amount, payment_method
FROM current_orders
WHERE status = 'delivered' AND total_amount > 100
    AND order_date >= TIMESTAMP '2025-01-01' AND order_date < TIMESTAMP '2025-07-01'
