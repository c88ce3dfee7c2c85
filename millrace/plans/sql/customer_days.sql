-- Each customer's last state per day, and what it does to their history.
WITH days AS (
    SELECT *, last_updated::DATE AS effective_date,
        list_transform([city, country, email, phone], lambda text: coalesce(text, '')) AS tracked
    FROM shop_customers
    QUALIFY row_number()
        OVER (PARTITION BY customer_id, effective_date ORDER BY last_updated DESC) = 1
)
SELECT *,
    CASE
        WHEN lag(tracked) OVER history IS NULL THEN 'inserted'
        WHEN lag(tracked) OVER history <> tracked THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM days
WINDOW history AS (PARTITION BY customer_id ORDER BY effective_date)
