-- The responses and records landed per source and day.
WITH answers AS (
    SELECT * FROM staged_json WHERE http_status = 200
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY payload_id) = 1
)
SELECT source_name, received_at::DATE AS run_date, count(*) AS responses,
    sum(CASE
        WHEN json_type(document) = 'ARRAY' THEN json_array_length(document)
        WHEN json_type(document, '/data') = 'ARRAY' THEN json_array_length(document, '/data')
        WHEN json_type(document) = 'OBJECT' OR document IS NULL THEN 1
        ELSE 0
    END)::BIGINT AS records,
    count(*) FILTER (document IS NULL) AS raw_text_responses
FROM answers
GROUP BY ALL
