-- The customer file's graded completeness, uniqueness and validity, and the scores made of them.
WITH customers AS (
    SELECT * EXCLUDE (line_no, has_email, tidy_email, tidy_phone) FROM customer_file
), counts AS (
    SELECT 'completeness' AS metric, name AS subject, value AS n
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM customers) ON COLUMNS(*))
    UNION ALL SELECT 'uniqueness', 'customer_id', count(DISTINCT [customer_id]) FROM customers
    UNION ALL SELECT 'uniqueness', 'email', count(DISTINCT [email]) FROM customers
    UNION ALL SELECT 'validity', 'email', count(*) FROM customer_file WHERE has_email
    UNION ALL SELECT 'validity', 'age', count(*) FROM customers WHERE age BETWEEN 0 AND 120
    UNION ALL SELECT 'duplicates', 'all', count(*) - count(DISTINCT customers) FROM customers
), shares AS (
    SELECT metric, subject, coalesce(n / nullif((SELECT count(*) FROM customers), 0), 0) AS share
    FROM counts
), means AS (
    SELECT avg(share) FILTER (metric = 'completeness') AS completeness,
        avg(share) FILTER (metric = 'uniqueness' AND subject = 'customer_id') AS uniqueness,
        avg(share) FILTER (metric = 'validity') AS validity,
        avg(share) FILTER (metric = 'duplicates') AS duplicates
    FROM shares
)
SELECT metric, subject, share AS metric_value,
    CASE metric
        WHEN 'completeness' THEN if(share = 1, 'GOOD', if(share >= 0.8, 'WARN', 'BAD'))
        WHEN 'validity' THEN if(share >= 0.9, 'GOOD', if(share >= 0.7, 'WARN', 'BAD'))
    END AS grade
FROM shares
UNION ALL
SELECT 'weighted_score', 'all', 0.4 * completeness + 0.3 * uniqueness + 0.3 * validity, NULL
FROM means
UNION ALL
SELECT 'report_score', 'all', (completeness + 1 - duplicates) / 2, NULL FROM means
