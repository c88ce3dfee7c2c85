-- The customers who are new or changed between the last two loads, and the columns that differ.
WITH snapshots AS (
    SELECT customer_id, is_later,
        [first_name || ' ' || last_name, email, phone, address, city, country] AS tracked
    FROM (VALUES (false, TIMESTAMP '2025-04-01'), (true, TIMESTAMP '2025-07-01')) t(is_later, taken)
    JOIN shop_customers ON last_updated < taken
    QUALIFY row_number() OVER (PARTITION BY customer_id, is_later ORDER BY last_updated DESC) = 1
)
SELECT later.customer_id, if(earlier.tracked IS NULL, 'inserted', 'updated') AS action,
    list_filter(
        ['customer_name', 'email', 'phone', 'address', 'city', 'country'],
        lambda name, place: later.tracked[place] IS DISTINCT FROM earlier.tracked[place]
    ) AS changed_columns
FROM snapshots later
LEFT JOIN snapshots earlier ON earlier.customer_id = later.customer_id AND NOT earlier.is_later
WHERE later.is_later AND later.tracked IS DISTINCT FROM earlier.tracked
