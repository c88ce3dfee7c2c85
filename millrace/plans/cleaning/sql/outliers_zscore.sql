-- The order rows whose amount lies within three standard deviations of the mean.
SELECT line_no, order_id, amount,
    (amount - avg(amount) OVER ()) / nullif(stddev_samp(amount) OVER (), 0) AS z_score
FROM orders_raw
WHERE isfinite(amount)
QUALIFY coalesce(abs(z_score) <= 3, true)
