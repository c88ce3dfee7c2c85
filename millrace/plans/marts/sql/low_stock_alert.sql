-- The products whose present stock is below ten.
SELECT product_id, product_name, category, supplier_id, stock, catalog_date
FROM current_products
WHERE stock < 10
