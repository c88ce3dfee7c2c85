-- Order rows, units, mean price and line totals per calendar month.
SELECT order_year, order_month, count(order_id) AS order_id_count,
    coalesce(sum(quantity), 0)::BIGINT AS quantity_sum, avg(price) AS price_mean,
    coalesce(sum(total_check), 0) AS total_check_sum
FROM transform_orders
WHERE order_date IS NOT NULL
GROUP BY ALL
