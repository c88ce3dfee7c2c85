-- The customer dimension without its surrogate keys.
SELECT customer_id, first_name, last_name, email, phone, city, country,
    customer_segment, effective_date, expiration_date, is_current
FROM customer_versions
