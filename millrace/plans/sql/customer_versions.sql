-- The customers' versions.
SELECT *,
    coalesce(lead(effective_date) OVER history - 1, DATE '9999-12-31') AS expiration_date,
    lead(effective_date) OVER history IS NULL AS is_current
FROM customer_days
WHERE action <> 'unchanged'
WINDOW history AS (PARTITION BY customer_id ORDER BY effective_date)
