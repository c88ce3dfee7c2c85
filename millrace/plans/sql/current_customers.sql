-- Each customer's newest state.
SELECT * FROM shop_customers
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY last_updated DESC) = 1
