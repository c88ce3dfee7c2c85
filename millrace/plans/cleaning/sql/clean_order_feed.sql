-- The plausible orders with their quantity and their customer's normalised contact details.
WITH quantities AS (
    SELECT order_id, sum(quantity)::BIGINT AS quantity
    FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id
), contacts AS (
    SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS phone,
        regexp_replace(COLUMNS('email|city|country'), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
    FROM current_customers
)
SELECT order_id, customer_id, order_date, total_amount, quantity, status,
    coalesce(shipping_address, 'N/A') AS shipping_address,
    lower(email) AS email, coalesce(phone, 'Unknown') AS phone,
    array_to_string(list_transform(
        regexp_extract_all(city, '\pL+|\PL+'), lambda run: upper(run[1]) || lower(run[2:])
    ), '') AS city,
    upper(country) AS country
FROM current_orders
JOIN quantities USING (order_id)
LEFT JOIN contacts USING (customer_id)
WHERE total_amount > 0 AND total_amount < 1000000 AND quantity > 0
