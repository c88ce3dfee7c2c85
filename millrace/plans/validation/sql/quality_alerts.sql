-- The days on which a source has far more invalid rows than its four weeks before would suggest.
WITH compared AS (
    SELECT source_name, run_date, total_records, invalid_records,
        (sum(invalid_records) OVER earlier + 1) / (sum(total_records) OVER earlier + 2) AS rate
    FROM quality_history
    WINDOW earlier AS (
        PARTITION BY source_name ORDER BY run_date
        RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
SELECT * EXCLUDE (rate), total_records * rate AS expected_invalid,
    (invalid_records - expected_invalid) / sqrt(expected_invalid * (1 - rate)) AS z_score
FROM compared
WHERE z_score > 3
