-- Validity, duplicates and gaps per source and day of arrival.
WITH arrivals AS (
    SELECT 'shop_orders' AS source_name, visible_at::DATE AS run_date,
        to_json(shop_orders) AS cells,
        total_amount BETWEEN 0 AND 1000000
            AND status IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled') AS is_valid
    FROM shop_orders
    UNION ALL
    SELECT 'shop_customers', last_updated::DATE, to_json(shop_customers),
        regexp_full_match(email, '[\pL\pN_.-]+@[\pL\pN_.-]+\.[\pL\pN_]+')
    FROM shop_customers
    UNION ALL
    SELECT 'feedback_docs', feedback_date::DATE, to_json(reviews), rating BETWEEN 1 AND 5
    FROM (SELECT * REPLACE (if(isnan(rating), NULL, rating) AS rating) FROM feedback_docs) reviews
), counts AS (
    SELECT source_name, run_date, count(*) AS n, count(*) FILTER (is_valid) AS valid_records,
        count(DISTINCT cells) AS different, sum(len(json_keys(cells))) AS all_cells,
        sum(len(list_filter(json_type(cells, '$.*'), lambda kind: kind = 'NULL')))::BIGINT AS gaps
    FROM arrivals WHERE run_date IS NOT NULL GROUP BY ALL
)
SELECT source_name, run_date, n AS total_records, valid_records,
    n - valid_records AS invalid_records,
    n - different AS duplicate_records, gaps AS null_values_count,
    ((20000 * (all_cells - gaps) + all_cells) // (2 * all_cells) * 0.0001)::DECIMAL(5, 4)
        AS completeness_rate,
    ((20000 * valid_records + n) // (2 * n) * 0.0001)::DECIMAL(5, 4) AS validity_rate,
    ((20000 * different + n) // (2 * n) * 0.0001)::DECIMAL(5, 4) AS uniqueness_rate
FROM counts
