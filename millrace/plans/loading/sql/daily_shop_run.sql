-- The ledger of a run over all days: what was extracted, loaded and quarantined on each.
WITH judged AS (
    SELECT *, total_amount BETWEEN 0 AND 1000000
        AND status IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled') AS is_valid
    FROM current_orders WHERE order_date IS NOT NULL
), days AS (
    SELECT order_date::DATE AS run_day, count(*) AS orders_extracted,
        count(*) FILTER (is_valid) AS orders_loaded,
        count(*) FILTER (NOT is_valid) AS orders_quarantined,
        coalesce(sum(total_amount) FILTER (is_valid), 0)::DECIMAL(20, 2) AS revenue
    FROM judged GROUP BY run_day
), facts AS (
    SELECT order_day, coalesce(first_day <= order_day, false) AS has_customer
    FROM sold_lines
    LEFT JOIN (
        SELECT customer_id, min(last_updated)::DATE AS first_day FROM shop_customers GROUP BY ALL
    ) USING (customer_id)
    WHERE order_id IN (SELECT order_id FROM judged WHERE is_valid)
)
SELECT *,
    (SELECT count(*) FROM facts WHERE order_day = run_day) AS fact_rows,
    (SELECT count(*) FROM facts WHERE order_day = run_day AND NOT has_customer)
        AS facts_without_customer,
    (SELECT count(DISTINCT feedback_id) FROM feedback_docs WHERE feedback_date::DATE = run_day)
        AS feedback_extracted,
    (SELECT count(*) FROM products_raw WHERE catalog_date = run_day) AS catalog_rows,
    (
        SELECT count(*) FROM raw_payloads
        WHERE source_name = 'daily_stats' AND http_status = 200 AND received_at::DATE = run_day
    ) AS api_responses,
    (
        SELECT count(*) FROM landed_files
        WHERE regexp_extract(file_path, '^deliveries/[^/]*/delivery_logs_(\d{8})\.[^/]*$', 1)
            = strftime(run_day, '%Y%m%d')
    ) AS delivery_files
FROM days
