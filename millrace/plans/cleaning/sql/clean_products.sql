-- One repaired row per product.
WITH firsts AS (
    SELECT * REPLACE (if(isnan(price), NULL, price) AS price) FROM products_raw
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY line_no) = 1
), unified AS (
    SELECT * REPLACE (
        regexp_replace(product_name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS product_name,
        CASE
            WHEN category IN ('electronics', 'ELECTRONICS', 'электроника') THEN 'Electronics'
            WHEN category IN ('home', 'HOME') THEN 'Home'
            WHEN category = 'office' THEN 'Office'
            WHEN category = 'sports' THEN 'Sports'
            ELSE category
        END AS category
    )
    FROM firsts WHERE price IS NULL OR price >= 0.01
)
SELECT product_id,
    array_to_string(list_transform(
        regexp_extract_all(product_name, '\pL+|\PL+'), lambda run: upper(run[1]) || lower(run[2:])
    ), '') AS product_name,
    coalesce(price, median(price) FILTER (category IS NOT NULL) OVER (PARTITION BY category))
        AS price,
    coalesce(category, 'Uncategorized') AS category,
    if(stock < 0, 0, stock) AS stock, supplier_id
FROM unified
