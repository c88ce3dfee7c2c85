-- Each product's last entry in its latest catalog.
SELECT * FROM products_raw
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY catalog_date DESC, line_no DESC) = 1
