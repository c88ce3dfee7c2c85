-- Orders, revenue, statuses, customers and the mean rating per day.
WITH dated AS (
    SELECT *, order_date::DATE AS analytics_date,
        analytics_date = min(analytics_date) OVER (PARTITION BY customer_id) AS is_first_day
    FROM current_orders WHERE order_date IS NOT NULL
), ratings AS (
    SELECT feedback_date::DATE AS analytics_date,
        ((200 * sum(rating::TEXT::DECIMAL(3, 2)))::BIGINT + count(*)) // (2 * count(*))
            AS hundredths
    FROM (SELECT DISTINCT * FROM feedback_docs WHERE rating BETWEEN 1 AND 5)
    GROUP BY analytics_date
)
SELECT analytics_date, count(*) AS total_orders, sum(total_amount)::DECIMAL(20, 2) AS total_revenue,
    (((200 * total_revenue)::BIGINT + sign(total_revenue) * total_orders)
        // (2 * total_orders) * 0.01)::DECIMAL(10, 2) AS avg_order_value,
    count(*) FILTER (status = 'pending') AS orders_pending,
    count(*) FILTER (status = 'processing') AS orders_processing,
    count(*) FILTER (status = 'shipped') AS orders_shipped,
    count(*) FILTER (status = 'delivered') AS orders_delivered,
    count(*) FILTER (status = 'cancelled') AS orders_cancelled,
    count(DISTINCT customer_id) AS unique_customers,
    count(DISTINCT customer_id) FILTER (is_first_day) AS new_customers,
    coalesce(max(hundredths) * 0.01, 0)::DECIMAL(3, 2) AS avg_customer_rating
FROM dated
LEFT JOIN ratings USING (analytics_date)
GROUP BY analytics_date
