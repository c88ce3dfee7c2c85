-- The customers whose newest state is active.
SELECT * FROM current_customers WHERE is_active
