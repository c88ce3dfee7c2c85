-- The default report: active customers with more than five orders, and what they have ordered.
SELECT customer_id, email, count(*) AS order_count,
    sum(total_amount)::DECIMAL(20, 2) AS total_amount
FROM current_customers
JOIN current_orders USING (customer_id)
WHERE is_active
GROUP BY ALL
HAVING order_count > 5
