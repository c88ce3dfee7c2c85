-- How each web request ends under a policy of three tries.
WITH tries AS (
    SELECT request_id, payload_id, http_status,
        row_number() OVER (PARTITION BY request_id ORDER BY attempt, payload_id) AS try_no,
        http_status BETWEEN 200 AND 299 OR http_status BETWEEN 400 AND 499 AND http_status <> 429
            OR try_no = least(3, count(*) OVER (PARTITION BY request_id)) AS ends
    FROM raw_payloads WHERE request IS NOT NULL
)
SELECT request_id, try_no::INT AS attempts,
    coalesce(http_status BETWEEN 200 AND 299, false) AS succeeded,
    http_status AS final_status, payload_id,
    coalesce(sum(if(http_status = 429, 10 * try_no, 5)) OVER earlier, 0)::INT AS wait_seconds
FROM tries
WINDOW earlier AS (
    PARTITION BY request_id ORDER BY try_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY ends AND count(*) FILTER (ends) OVER earlier = 0
