-- Active events, their distinct users and their amount per type.
SELECT event_type, count(*) AS event_count, count(DISTINCT user_id) AS unique_users,
    coalesce(sum(if(isnan(amount), NULL, amount)), 0) AS total_amount
FROM (SELECT DISTINCT * FROM web_events WHERE status = 'active')
GROUP BY event_type
