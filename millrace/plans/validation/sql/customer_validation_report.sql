-- Valid and invalid customer rows per layer and check, with the overall score and verdict.
WITH flags AS (
    SELECT has_email AS valid_email, regexp_full_match(phone, '\+7\d{10}') AS valid_phone,
        age BETWEEN 0 AND 120 AS valid_age_range,
        customer_id IS NOT NULL AND email IS NOT NULL AND full_name IS NOT NULL AS required_fields,
        count(*) OVER (PARTITION BY customer_id) = 1 AS unique_id,
        valid_email AND valid_phone AND valid_age_range AND required_fields AND unique_id
            AS all_domain,
        age IS NULL OR age >= 18 AS is_adult,
        city IS NULL OR city IN ('Moscow', 'SPB', 'Kazan', 'Ekaterinburg', 'Novosibirsk')
            AS valid_city,
        has_email AS has_valid_email,
        is_adult AND valid_city AND has_valid_email AS all_business
    FROM customer_file
), rates AS (
    SELECT *, coalesce(valid_rows / nullif(n, 0), 0) AS pass_rate
    FROM (
        UNPIVOT (SELECT count(*) AS n, count(nullif(COLUMNS(*), false)) FROM flags)
        ON COLUMNS(* EXCLUDE (n)) INTO NAME flag VALUE valid_rows
    )
)
SELECT if(flag IN ('is_adult', 'valid_city', 'has_valid_email', 'all_business'),
        'business', 'domain') AS layer,
    if(flag LIKE 'all%', 'all', flag) AS check_name,
    valid_rows, n - valid_rows AS invalid_rows, pass_rate,
    0.3 + sum(pass_rate * CASE flag WHEN 'all_domain' THEN 0.4 WHEN 'all_business' THEN 0.3 END)
        OVER () AS overall_score,
    if(bool_and(pass_rate > 0.8) FILTER (flag LIKE 'all%') OVER (), 'PASSED', 'FAILED') AS verdict
FROM rates
