-- One plausible, standardised row per customer.
WITH firsts AS (
    SELECT * FROM customer_file
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY line_no) = 1
), filled AS (
    SELECT * REPLACE (coalesce(age, median(age) OVER ()) AS age) FROM firsts
)
SELECT customer_id, tidy_email AS email, full_name, age, coalesce(city, 'Unknown') AS city,
    CASE
        WHEN gender IN ('M', 'Male', 'М', 'м') THEN 'male'
        WHEN gender IN ('F', 'Female', 'Ж', 'ж') THEN 'female'
        ELSE gender
    END AS gender,
    tidy_phone AS phone, registration_date
FROM filled
WHERE age BETWEEN 0 AND 120
