-- Customers and revenue by the customer's segment on the order's day.
SELECT customer_segment, count(DISTINCT customer_id) AS customers,
    sum(total_price)::DECIMAL(20, 2) AS revenue
FROM sold_lines
JOIN customer_versions USING (customer_id)
WHERE order_day BETWEEN effective_date AND expiration_date
GROUP BY customer_segment
