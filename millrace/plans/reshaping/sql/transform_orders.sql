-- The order file with calculated columns, size classes and its amount scaled to 0..1.
SELECT * EXCLUDE (amount, scaled),
    if(isnan(quantity * price), NULL, quantity * price) AS total_check,
    year(order_date)::INT AS order_year, month(order_date)::INT AS order_month,
    coalesce(amount > 1000, false) AS is_large_order,
    CASE WHEN amount < 0 THEN NULL WHEN amount <= 100 THEN 'small' WHEN amount <= 500 THEN 'medium'
        WHEN amount <= 1000 THEN 'large' WHEN amount <= 10000 THEN 'xlarge' END AS amount_category,
    CASE WHEN quantity < 0 THEN NULL WHEN quantity <= 1 THEN 'single' WHEN quantity <= 3 THEN 'few'
        WHEN quantity <= 10 THEN 'many' WHEN quantity <= 100 THEN 'bulk' END AS quantity_category,
    if(isnan(scaled), NULL, scaled) AS amount_scaled
FROM (
    SELECT *,
        (amount - min(amount) OVER ()) / nullif(max(amount) OVER () - min(amount) OVER (), 0)
            AS scaled
    FROM order_file
)
