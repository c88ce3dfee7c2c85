-- Catalog entries whose missing price is taken from the product's last entry that had one.
WITH entries AS (
    SELECT line_no, product_id, catalog_date, if(isnan(price), NULL, price) AS listed
    FROM products_raw WHERE product_id IS NOT NULL
)
SELECT line_no, product_id, catalog_date,
    last_value(listed IGNORE NULLS) OVER (PARTITION BY product_id ORDER BY catalog_date, line_no)
        AS price,
    listed IS NULL AND price IS NOT NULL AS is_filled
FROM entries
