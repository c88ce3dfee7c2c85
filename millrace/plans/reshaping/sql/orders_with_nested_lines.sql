-- Each order with the list of its lines, named from the latest catalog.
WITH nested AS (
    SELECT order_id, list(
        struct_pack(item_id, product_id, product_name, category, quantity, total_price)
        ORDER BY item_id
    ) AS order_lines
    FROM (SELECT DISTINCT * FROM order_items)
    LEFT JOIN current_products USING (product_id)
    GROUP BY order_id
)
SELECT order_id, customer_id, coalesce(len(order_lines), 0)::INT AS line_count,
    coalesce(order_lines, []) AS order_lines
FROM current_orders
LEFT JOIN nested USING (order_id)
