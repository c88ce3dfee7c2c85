-- How much of each text column of the customer dump has its expected shape.
WITH flags AS (
    SELECT regexp_full_match(email, '[\pL\pN_.-]+@[\pL\pN_.-]+\.[\pL\pN_]+') AS email,
        regexp_full_match(phone, '\+7\d{10}') AS phone,
        regexp_full_match(COLUMNS('_date$'), '\d{4}-\d\d-\d\d'),
        regexp_full_match(COLUMNS('^(total_purchases|age)$'), '\d+'),
        regexp_full_match(total_amount_spent, '\d+(\.\d\d?)?') AS total_amount_spent
    FROM crm_customers
)
SELECT column_name, matching_rows, coalesce(matching_rows / nullif(n, 0), 0) AS consistency
FROM (
    UNPIVOT (SELECT count(*) AS n, count(nullif(COLUMNS(*), false)) FROM flags)
    ON COLUMNS(* EXCLUDE (n)) INTO NAME column_name VALUE matching_rows
)
