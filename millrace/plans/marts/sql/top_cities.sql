-- The ten cities with the most revenue under their customers' current versions.
WITH cities AS (
    SELECT nullif(city, '') AS city, count(DISTINCT order_id) AS order_count,
        sum(total_price)::DECIMAL(20, 2) AS revenue
    FROM sold_lines
    JOIN customer_versions USING (customer_id)
    WHERE is_current AND order_day >= effective_date
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY revenue DESC, city NULLS LAST)::INT AS place, *
FROM cities
QUALIFY place <= 10
