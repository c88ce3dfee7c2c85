-- The product dimension without its surrogate keys.
WITH days AS (
    SELECT product_id, product_name, category, try_cast(price::TEXT AS DECIMAL(10, 2)) AS price,
        catalog_date AS effective_date
    FROM products_raw
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, catalog_date ORDER BY line_no DESC) = 1
), openings AS (
    SELECT *,
        list_transform([product_name, category, price::TEXT], lambda text: coalesce(text, ''))
            AS tracked
    FROM days
    QUALIFY tracked IS DISTINCT FROM lag(tracked)
        OVER (PARTITION BY product_id ORDER BY effective_date)
)
SELECT * EXCLUDE (tracked),
    coalesce(lead(effective_date) OVER history - 1, DATE '9999-12-31') AS expiration_date,
    lead(effective_date) OVER history IS NULL AS is_current
FROM openings
WINDOW history AS (PARTITION BY product_id ORDER BY effective_date)
