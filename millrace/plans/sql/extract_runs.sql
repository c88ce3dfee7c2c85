-- The three runs of the incremental extracts.
SELECT * FROM (
    VALUES (1, TIMESTAMP '2024-12-31 20:00'), (2, TIMESTAMP '2025-03-31 20:00'),
        (3, TIMESTAMP '2025-06-30 20:00')
) runs(run_no, run_time)
