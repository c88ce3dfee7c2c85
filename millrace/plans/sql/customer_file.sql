-- The customer file with NaN as null, and the checked and tidied forms of its contact details.
SELECT * EXCLUDE (digits) REPLACE (if(isnan(age), NULL, age) AS age),
    coalesce(regexp_full_match(email, '[\pL\pN_.-]+@[\pL\pN_.-]+\.[\pL\pN_]+'), false) AS has_email,
    regexp_replace(lower(email), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS tidy_email,
    CASE
        WHEN digits = '' THEN NULL
        WHEN length(digits) = 11 AND digits LIKE '8%' THEN '+7' || digits[2:]
        WHEN digits LIKE '7%' THEN '+' || digits
        ELSE '+7' || digits
    END AS tidy_phone
FROM (SELECT *, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM customers_raw)
