-- The order rows without a known customer or without a known product.
SELECT line_no, order_id, customer_id, product_id,
    coalesce(customer_id IN (SELECT customer_id FROM customers_raw), false) AS has_customer,
    coalesce(product_id IN (SELECT product_id FROM products_raw), false) AS has_product
FROM orders_raw
WHERE NOT EXISTS (SELECT * FROM customers_raw WHERE customer_id = orders_raw.customer_id)
    OR NOT EXISTS (SELECT * FROM products_raw WHERE product_id = orders_raw.product_id)
