-- The validity and quality score of the cleaned sales.
WITH judged AS (
    SELECT transaction_id, price >= 0.01 AS has_price, sale_date <= DATE '2025-06-30' AS has_date,
        regexp_full_match(email, '[\pL\pN_.-]+@[\pL\pN_.-]+\.[\pL\pN_]+') AS has_email,
        list_count(list_value(UNPACK(COLUMNS(*)::TEXT))) / 11 AS filled
    FROM clean_sales
)
SELECT count(*) AS total_records, count(*) FILTER (has_price) AS valid_price,
    count(*) FILTER (has_email) AS valid_email, count(*) FILTER (has_date) AS valid_date,
    count(*) FILTER (has_price AND has_email AND has_date) AS valid_records,
    coalesce(valid_records / nullif(total_records, 0), 0) AS pass_rate,
    coalesce(avg(filled), 0) AS completeness,
    coalesce(count(DISTINCT [transaction_id]) / nullif(total_records, 0), 0) AS uniqueness,
    0.4 * completeness + 0.6 * uniqueness AS quality_score
FROM judged
