-- The minutes of a day, with the orders placed in each.
WITH minutes AS (SELECT (range // 60)::INT AS h, (range % 60)::INT AS m FROM range(1440))
SELECT h * 100 + m AS time_key, h AS "hour", m AS "minute",
    CASE WHEN h BETWEEN 6 AND 11 THEN 'Morning' WHEN h BETWEEN 12 AND 17 THEN 'Afternoon'
        WHEN h BETWEEN 18 AND 22 THEN 'Evening' ELSE 'Night' END AS time_of_day,
    h BETWEEN 9 AND 18 AS is_business_hours, count(order_id) AS order_count
FROM minutes
LEFT JOIN current_orders ON hour(order_date) = h AND minute(order_date) = m
GROUP BY h, m
