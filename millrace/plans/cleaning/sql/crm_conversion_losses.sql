-- The texts of the customer dump that do not convert to their column's type, with their rows.
WITH cells AS (
    SELECT column_name, regexp_replace(cell, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS text
    FROM crm_customers UNPIVOT (cell FOR column_name IN (
        registration_date, last_purchase_date, total_purchases, total_amount_spent, age
    ))
)
SELECT column_name, text, count(*) AS row_count
FROM cells
WHERE text <> '' AND CASE
    WHEN column_name LIKE '%date' THEN
        NOT regexp_full_match(text, '\d{4}\D\d\d\D\d\d|\d\d\D\d\d\D\d{4}') OR contains(text, '0000')
        OR try_strptime(text, ['%Y-%m-%d', '%d/%m/%Y', '%d.%m.%Y', '%Y/%m/%d']) IS NULL
    WHEN column_name = 'total_amount_spent' THEN
        NOT regexp_full_match(text, '[+-]?\d+(\.\d+)?') OR try_cast(text AS DECIMAL(10, 2)) IS NULL
    ELSE try_cast(regexp_extract(text, '^([+-]?\d+)(\.0+)?$', 1) AS INT) IS NULL
END
GROUP BY ALL
