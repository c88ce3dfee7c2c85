-- The number and sum of every customer's orders.
SELECT customer_id, email, first_name || ' ' || last_name AS full_name,
    count(order_id) AS order_count, sum(total_amount)::DECIMAL(20, 2) AS total_amount
FROM current_customers
LEFT JOIN current_orders USING (customer_id)
GROUP BY ALL
