-- The place, type, rows and nulls of every column extracted from the shop database.
WITH layout AS (
    SELECT table_name AS source_table, ordinal_position AS "position", column_name,
        CASE data_type
            WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type)
        END AS data_type
    FROM information_schema.columns
), counts AS (
    SELECT 'shop_customers' AS source_table, count(*) AS n, count(COLUMNS(*)) FROM shop_customers
    UNION ALL BY NAME
    SELECT 'shop_orders' AS source_table, count(*) AS n, count(COLUMNS(*)) FROM shop_orders
    UNION ALL BY NAME
    SELECT 'order_items' AS source_table, count(*) AS n, count(COLUMNS(*)) FROM order_items
)
SELECT layout.*, n AS row_count, n - filled AS null_count
FROM layout
JOIN (
    UNPIVOT counts ON COLUMNS(* EXCLUDE (source_table, n)) INTO NAME column_name VALUE filled
) USING (source_table, column_name)
