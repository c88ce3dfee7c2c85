-- Page views, visitors and the share of visitors who bought, per day.
SELECT event_timestamp::DATE AS analytics_date,
    count(DISTINCT event_id) FILTER (event_type = 'page_view') AS total_page_views,
    count(DISTINCT user_id) AS unique_visitors,
    coalesce(
        (20000 * count(DISTINCT user_id) FILTER (event_type = 'purchase') + unique_visitors)
            // nullif(2 * unique_visitors, 0) * 0.0001,
        0
    )::DECIMAL(5, 4) AS conversion_rate
FROM web_events
WHERE event_timestamp IS NOT NULL
GROUP BY analytics_date
