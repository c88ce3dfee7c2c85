-- The order rows whose amount lies between the interquartile fences.
WITH quartiles AS (
    SELECT *, quantile_cont(amount, 0.25) OVER () AS q1, quantile_cont(amount, 0.75) OVER () AS q3
    FROM orders_raw WHERE isfinite(amount)
)
SELECT line_no, order_id, amount,
    q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM quartiles
WHERE amount BETWEEN lower_fence AND upper_fence
