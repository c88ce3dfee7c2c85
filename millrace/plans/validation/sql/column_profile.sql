-- Gaps, distinct values, numeric statistics and the most frequent texts of each order column.
WITH numbers AS (
    SELECT column_name, if(isnan(number), NULL, number) AS number
    FROM (SELECT COLUMNS('_id|quantity|price|amount')::DOUBLE FROM orders_raw)
    UNPIVOT (number FOR column_name IN (COLUMNS(*)))
), statistics AS (
    SELECT column_name, avg(number) AS mean, stddev_samp(number) AS std_dev,
        min(number) AS minimum, max(number) AS maximum, median(number) AS median
    FROM numbers GROUP BY column_name
), copies AS (
    SELECT column_name, text, count(*) AS n
    FROM (
        SELECT COLUMNS(* EXCLUDE (line_no, price, amount))::TEXT,
            (if(isnan(COLUMNS('price|amount')), NULL, COLUMNS('price|amount')) + 0)::TEXT
        FROM orders_raw
    ) UNPIVOT (text FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
), counts AS (
    SELECT column_name, lower(column_type).replace('varchar', 'string') AS data_type,
        coalesce(sum(n), 0)::BIGINT AS filled, count(text) AS distinct_values,
        coalesce(list(text ORDER BY n DESC, text) FILTER (n > 0), [])[:5] AS top_values,
        coalesce(list(n ORDER BY n DESC, text) FILTER (n > 0), [])[:5] AS top_counts
    FROM (DESCRIBE SELECT * EXCLUDE (line_no) FROM orders_raw)
    LEFT JOIN copies USING (column_name)
    GROUP BY ALL
)
SELECT column_name, data_type, filled, total - filled AS missing,
    coalesce(missing / nullif(total, 0), 0) AS missing_share, distinct_values,
    mean, std_dev, minimum, maximum, median,
    if(data_type = 'string', top_values, NULL) AS top_values,
    if(data_type = 'string', top_counts, NULL) AS top_counts
FROM (SELECT *, (SELECT count(*) FROM orders_raw) AS total FROM counts)
LEFT JOIN statistics USING (column_name)
