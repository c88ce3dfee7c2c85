-- The speed of the last day's loads per table.
WITH loads AS (
    SELECT if(json_type(document, '/table_name') = 'VARCHAR', document ->> '/table_name', NULL)
            AS table_name,
        try_cast((document -> '/records_per_second')::TEXT AS DOUBLE) AS speed,
        document ->> '/load_timestamp' AS loaded_at
    FROM staged_json WHERE source_name = 'load_log'
)
SELECT table_name, avg(speed) AS avg_records_per_sec, max(speed) AS max_records_per_sec,
    min(speed) AS min_records_per_sec, count(*) AS load_count
FROM loads
WHERE regexp_full_match(loaded_at, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
    AND try_strptime(loaded_at, '%Y-%m-%d %H:%M:%S') > TIMESTAMP '2025-06-30'
GROUP BY table_name
