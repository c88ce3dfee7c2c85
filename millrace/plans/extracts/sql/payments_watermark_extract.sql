-- The payments that the runs extract. A run's mark is the greatest update time seen before it.
WITH seen AS (
    SELECT * EXCLUDE (run_time, payload_id, received_at)
    FROM extract_runs JOIN payment_versions ON received_at <= run_time
    QUALIFY row_number() OVER (PARTITION BY run_no, doc_id ORDER BY payload_id DESC) = 1
)
SELECT * FROM seen
WHERE updated_at > ALL (
    SELECT updated_at FROM seen earlier
    WHERE earlier.run_no < seen.run_no AND updated_at IS NOT NULL
)
