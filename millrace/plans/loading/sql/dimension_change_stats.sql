-- New, changed and unchanged customers per daily batch.
SELECT effective_date AS batch_date,
    count(*) FILTER (action = 'inserted') AS inserted,
    count(*) FILTER (action = 'updated') AS updated,
    count(*) FILTER (action = 'unchanged') AS unchanged
FROM customer_days
GROUP BY batch_date
