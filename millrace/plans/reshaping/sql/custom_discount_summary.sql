-- Each product's greatest discount, and its mean discount without the outer tenths.
WITH discounts AS (
    SELECT product_id,
        round_even((price * quantity - amount) / (price * quantity) * 10000, 0) AS discount
    FROM orders_raw
    WHERE product_id IS NOT NULL AND isfinite(price) AND isfinite(amount) AND price * quantity <> 0
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY discount) AS place,
        count(*) OVER (PARTITION BY product_id) AS n
    FROM discounts
)
SELECT product_id, count(*) AS order_rows, max(discount) AS max_discount_bp,
    avg(discount) FILTER (place > n // 10 AND place <= n - n // 10) AS trimmed_discount_bp
FROM ranked
GROUP BY product_id
