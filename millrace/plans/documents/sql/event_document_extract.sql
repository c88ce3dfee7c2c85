-- The thousand latest mid-sized carts and purchases made on mobile devices.
SELECT row_number() OVER (ORDER BY event_timestamp DESC NULLS LAST, amount DESC, event_id)::INT
    AS place,
    event_id, user_id, event_type, event_timestamp, page, amount, metadata.country AS country
FROM (SELECT DISTINCT * FROM web_events)
WHERE event_type IN ('purchase', 'add_to_cart') AND metadata.device = 'mobile'
    AND amount > 100 AND amount < 500
QUALIFY place <= 1000
