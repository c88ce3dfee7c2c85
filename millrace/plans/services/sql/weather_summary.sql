-- Each city's latest weather with alerts, and the extremes of its latest forecast.
WITH newest AS (
    SELECT source_name, request.city AS city, document FROM staged_json
    WHERE http_status = 200 AND city IS NOT NULL AND json_type(document) = 'OBJECT'
    QUALIFY row_number() OVER (
        PARTITION BY source_name, city ORDER BY received_at DESC, payload_id DESC
    ) = 1
), outlook AS (
    SELECT city, min(try_cast((entry -> '/main/temp_min')::TEXT AS DOUBLE)) AS min_temperature,
        max(try_cast((entry -> '/main/temp_max')::TEXT AS DOUBLE)) AS max_temperature,
        avg(try_cast((entry -> '/main/humidity')::TEXT AS DOUBLE)) AS avg_humidity
    FROM (
        SELECT city, unnest(document -> '$.list[*]') AS entry
        FROM newest WHERE source_name = 'forecast'
    )
    GROUP BY city
)
SELECT city, try_cast((document -> '/main/temp')::TEXT AS DOUBLE) AS current_temperature,
    if(json_type(document, '$.weather[0].description') = 'VARCHAR',
        document ->> '$.weather[0].description', NULL) AS description,
    min_temperature, max_temperature, avg_humidity,
    coalesce(current_temperature < 0, false) AS frost_alert,
    coalesce(try_cast((document -> '/main/humidity')::TEXT AS DOUBLE) > 80, false)
        AS humidity_alert,
    coalesce(try_cast((document -> '/wind/speed')::TEXT AS DOUBLE) > 10, false) AS wind_alert
FROM newest
LEFT JOIN outlook USING (city)
WHERE source_name = 'weather'
