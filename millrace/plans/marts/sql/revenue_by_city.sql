-- The orders and revenue of 2025 by the customer's city on the order's day.
SELECT nullif(city, '') AS city, count(DISTINCT order_id) AS total_orders,
    sum(total_price)::DECIMAL(20, 2) AS total_revenue, avg(total_price) AS avg_order_value
FROM sold_lines
JOIN customer_versions USING (customer_id)
WHERE order_day BETWEEN effective_date AND expiration_date AND year(order_day) = 2025
GROUP BY ALL
