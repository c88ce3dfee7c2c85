-- Each customer row's errors and status, with the fixes applied unless it is quarantined.
WITH judged AS (
    SELECT *,
        concat_ws(',',
            CASE WHEN NOT has_email AND contains(email, '@') THEN 'email_format' END,
            CASE WHEN email IS NULL OR NOT contains(email, '@') THEN 'email_invalid' END,
            CASE WHEN age NOT BETWEEN 0 AND 120 THEN 'age_outlier' END,
            CASE WHEN age IS NULL THEN 'age_missing' END
        ) AS errors,
        CASE WHEN has_email THEN email ELSE tidy_email END AS fixed_email,
        coalesce(age, median(age) OVER ()) AS fixed_age,
        regexp_full_match(fixed_email, '[\pL\pN_.-]+@[\pL\pN_.-]+\.[\pL\pN_]+')
            AND fixed_age BETWEEN 0 AND 120 AS passes
    FROM customer_file
)
SELECT line_no, customer_id, errors,
    CASE WHEN errors = '' THEN 'clean' WHEN passes THEN 'fixed' ELSE 'quarantined' END AS status,
    if(passes, fixed_email, email) AS email,
    if(passes, fixed_age, age) AS age,
    if(passes, tidy_phone, phone) AS phone
FROM judged
