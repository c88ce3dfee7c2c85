-- Rows, gaps and duplicates after each step of the customer cleaning.
WITH loaded AS (
    SELECT * EXCLUDE (has_email, tidy_email, tidy_phone) FROM customer_file
), firsts AS (
    SELECT * FROM loaded QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY line_no) = 1
), filled AS (
    SELECT * REPLACE (coalesce(age, median(age) OVER ()) AS age, coalesce(city, 'Unknown') AS city)
    FROM firsts
), outputs AS (
    SELECT step_no, line_no, [
        customer_id::TEXT, email, full_name, (age + 0)::TEXT, city, gender, phone,
        registration_date::TEXT
    ] AS cells
    FROM (
        SELECT 1 AS step_no, * FROM loaded
        UNION ALL SELECT 2, * FROM firsts
        UNION ALL SELECT 3, * FROM filled
        UNION ALL SELECT 4, * FROM filled WHERE age BETWEEN 0 AND 120
    )
), counted AS (
    SELECT step_no, step_name, count(line_no) AS rows_after,
        coalesce(sum(8 - list_count(cells)), 0)::BIGINT AS missing_cells,
        count(line_no) - count(DISTINCT cells) AS duplicate_rows
   
    FROM (VALUES (1, 'load'), (2, 'deduplicate'), (3, 'fill'), (4, 'age_range'))
        steps(step_no, step_name)
    LEFT JOIN outputs USING (step_no)
    GROUP BY ALL
)
SELECT step_no, step_name, lag(rows_after, 1, rows_after) OVER (ORDER BY step_no) AS rows_before,
    rows_after, rows_before - rows_after AS rows_removed, missing_cells, duplicate_rows
FROM counted
