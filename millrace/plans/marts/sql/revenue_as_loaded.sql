-- Orders and revenue per month and the country that the warehouse held when the order was placed.
SELECT strftime(order_date, '%Y-%m') AS order_month, valid_from IS NOT NULL AS was_loaded, country,
    count(*) AS order_count, sum(total_amount)::DECIMAL(20, 2) AS revenue
FROM current_orders orders
LEFT JOIN warehouse_customer_load customer ON orders.customer_id = customer.customer_id
    AND valid_from <= order_date AND (valid_to IS NULL OR order_date < valid_to)
WHERE order_date IS NOT NULL
GROUP BY ALL
