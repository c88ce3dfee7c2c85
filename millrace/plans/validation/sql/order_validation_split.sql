-- Every distinct order state with the outcome of its checks.
SELECT DISTINCT order_id, updated_at, total_amount, status,
    total_amount BETWEEN 0 AND 1000000 AS valid_amount,
    status IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled') AS valid_status,
    valid_amount AND valid_status AS is_valid
FROM shop_orders
