-- The orders that the runs extract. A run's mark is the greatest creation time seen up to it.
WITH seen AS (
    SELECT * FROM extract_runs JOIN shop_orders ON visible_at <= run_time
    QUALIFY row_number() OVER (PARTITION BY run_no, order_id ORDER BY updated_at DESC) = 1
        AND status <> 'cancelled'
), marks AS (
    SELECT run_no,
        (SELECT max(created_at) FROM seen WHERE seen.run_no < runs.run_no) AS old_mark,
        (SELECT max(created_at) FROM seen WHERE seen.run_no <= runs.run_no) AS new_mark
    FROM extract_runs runs
)
SELECT run_no, order_id, customer_id, order_date, total_amount, created_at, new_mark
FROM seen
JOIN marks USING (run_no)
WHERE old_mark IS NULL OR created_at > old_mark
