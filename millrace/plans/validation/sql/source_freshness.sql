-- Each source's rows, its latest update and how far that lags behind.
WITH sources AS (
    SELECT 'shop_orders' AS source_table, count(*) AS row_count, max(updated_at) AS latest_update
    FROM shop_orders
    UNION ALL SELECT 'shop_customers', count(*), max(last_updated) FROM shop_customers
    UNION ALL SELECT 'web_events', count(*), max(created_at) FROM web_events
    UNION ALL SELECT 'feedback_docs', count(*), max(feedback_date) FROM feedback_docs
    UNION ALL SELECT 'products_raw', count(*), max(catalog_date) FROM products_raw
    UNION ALL SELECT 'landed_files', count(*), max(modified_at) FROM landed_files
    UNION ALL SELECT 'raw_payloads', count(*), max(received_at) FROM raw_payloads
)
SELECT *, date_sub('second', latest_update, TIMESTAMP '2025-07-01') AS lag_seconds FROM sources
