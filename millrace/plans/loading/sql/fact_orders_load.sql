-- Order lines with the customer and product versions valid on the order's day, but no keys.
SELECT item_id, order_id, line.customer_id, line.product_id,
    customer.effective_date AS customer_since, product.effective_date AS product_since,
    strftime(order_date, '%Y%m%d')::INT AS date_key, strftime(order_date, '%H%M')::INT AS time_key,
    quantity, unit_price, total_price::DECIMAL(12, 2) AS total_amount, status AS order_status,
    payment_method
FROM sold_lines line
LEFT JOIN customer_versions customer ON line.customer_id = customer.customer_id
    AND order_day BETWEEN customer.effective_date AND customer.expiration_date
LEFT JOIN dim_products_load product ON line.product_id = product.product_id
    AND order_day BETWEEN product.effective_date AND product.expiration_date
