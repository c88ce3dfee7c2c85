-- The quarantined customer rows after a second try with their email from the shop database.
WITH known AS (
    SELECT customer_id,
        regexp_replace(lower(email), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS known_email
    FROM current_customers
    WHERE regexp_full_match(known_email, '[\pL\pN_.-]+@[\pL\pN_.-]+\.[\pL\pN_]+')
), tried AS (
    SELECT *,
        CASE
            WHEN has_email THEN email
            WHEN regexp_full_match(tidy_email, '[\pL\pN_.-]+@[\pL\pN_.-]+\.[\pL\pN_]+')
                THEN tidy_email
            ELSE known_email
        END AS sound_email,
        coalesce(age, median(age) OVER ()) AS fixed_age,
        concat_ws(',',
            CASE WHEN sound_email IS NULL
                THEN if(contains(email, '@'), 'email_format', 'email_invalid') END,
            CASE WHEN fixed_age NOT BETWEEN 0 AND 120 THEN 'age_outlier' END,
            CASE WHEN fixed_age IS NULL THEN 'age_missing' END
        ) AS errors
    FROM customer_file
    LEFT JOIN known USING (customer_id)
)
SELECT line_no, customer_id, if(errors = '', 'released', 'held') AS outcome, errors,
    if(errors = '', sound_email, email) AS email,
    if(errors = '', fixed_age, age) AS age,
    if(errors = '', tidy_phone, phone) AS phone
FROM tried
WHERE line_no IN (SELECT line_no FROM customer_error_triage WHERE status = 'quarantined')
