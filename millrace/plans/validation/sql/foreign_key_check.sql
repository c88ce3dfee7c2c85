-- Valid and orphan rows per child column, with the least orphan keys.
WITH children AS (
    SELECT 'orders_raw.customer_id' AS child_column, customer_id AS id FROM orders_raw
    UNION ALL SELECT 'orders_raw.product_id', product_id FROM orders_raw
    UNION ALL SELECT 'order_items.order_id', order_id FROM order_items
    UNION ALL SELECT 'shop_orders.customer_id', customer_id FROM shop_orders
    UNION ALL SELECT 'web_events.user_id', user_id FROM web_events
), parents AS (
    SELECT 'orders_raw.customer_id' AS child_column, customer_id AS id FROM customers_raw
    UNION SELECT 'orders_raw.product_id', product_id FROM products_raw
    UNION SELECT 'order_items.order_id', order_id FROM shop_orders
    UNION SELECT 'shop_orders.customer_id', customer_id FROM shop_customers
    UNION SELECT 'web_events.user_id', customer_id FROM shop_customers
), judged AS (
    SELECT children.*, parents.child_column IS NULL AS is_orphan
    FROM children LEFT JOIN parents
        ON children.child_column = parents.child_column
            AND children.id IS NOT DISTINCT FROM parents.id
)
SELECT child_column, count(is_orphan) AS total_rows, count(*) FILTER (NOT is_orphan) AS valid_rows,
    count(*) FILTER (is_orphan) AS orphan_rows,
    count(DISTINCT id) FILTER (is_orphan) AS orphan_keys,
    coalesce(list_sort(list_distinct(list(id) FILTER (is_orphan)))[:10], []) AS first_orphans
FROM unnest([
    'orders_raw.customer_id', 'orders_raw.product_id', 'order_items.order_id',
    'shop_orders.customer_id', 'web_events.user_id'
]) listed(child_column)
LEFT JOIN judged USING (child_column)
GROUP BY child_column
