-- The order file with NaN as null and its dates typed.
SELECT * REPLACE (
    if(isnan(price), NULL, price) AS price,
    if(isnan(amount), NULL, amount) AS amount,
    CASE WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d') AND order_date >= '0001'
        THEN try_cast(order_date AS DATE) END AS order_date,
    CASE WHEN regexp_full_match(delivery_date, '\d{4}-\d\d-\d\d') AND delivery_date >= '0001'
        THEN try_cast(delivery_date AS DATE) END AS delivery_date
)
FROM orders_raw
