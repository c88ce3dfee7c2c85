-- Runs, successes, failures, mean duration and records per job, task and day.
WITH runs AS (
    SELECT document, list_transform(
        json_extract(document, ['/dag_id', '/task_id', '/execution_date', '/status']),
        lambda found: if(json_type(found) = 'VARCHAR', found ->> '$', NULL)
    ) AS texts
    FROM staged_json WHERE source_name = 'run_log' AND json_type(document) = 'OBJECT'
)
SELECT texts[1] AS dag_id, texts[2] AS task_id,
    if(regexp_full_match(texts[3], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'),
        try_strptime(texts[3], '%Y-%m-%d %H:%M:%S')::DATE, NULL) AS execution_day,
    count(*) AS total_runs,
    count(*) FILTER (texts[4] = 'success') AS successful_runs,
    count(*) FILTER (texts[4] = 'failed') AS failed_runs,
    avg(try_cast((document -> '/duration_seconds')::TEXT AS DOUBLE)) AS avg_duration_seconds,
    (sum(try_cast(document ->> '/records_processed' AS BIGINT))
        FILTER (json_type(document, '/records_processed') LIKE '%BIGINT'))::BIGINT
        AS total_records_processed
FROM runs
GROUP BY ALL
