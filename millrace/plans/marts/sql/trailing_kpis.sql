-- The mart's 30 latest days, with the revenue of the last 30 calendar days.
SELECT analytics_date, total_orders, total_revenue, avg_customer_rating,
    (sum(total_revenue) FILTER (analytics_date >= DATE '2025-06-01') OVER ())::DECIMAL(20, 2)
        AS trailing_revenue
FROM daily_analytics_upsert
ORDER BY analytics_date DESC
LIMIT 30
