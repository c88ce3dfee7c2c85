-- All versions of the customers who have more than one.
SELECT customer_id, effective_date, expiration_date, city,
    if(is_current, 'Current', 'Historical') AS version_status,
    row_number() OVER (PARTITION BY customer_id ORDER BY effective_date DESC) = 2
        AS is_latest_closed
FROM customer_versions
QUALIFY count(*) OVER (PARTITION BY customer_id) > 1
