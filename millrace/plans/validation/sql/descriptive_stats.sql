-- Descriptive statistics of the finite quantities, prices and amounts.
SELECT measure, count(number) AS value_count, coalesce(sum(number), 0) AS total,
    avg(number) AS mean, min(number) AS minimum, max(number) AS maximum,
    maximum - minimum AS value_range, stddev_pop(number) AS std_dev,
    list(number ORDER BY number)[count(number) // 2 + 1] AS median
FROM unnest(['quantity', 'price', 'amount']) listed(measure)
LEFT JOIN (
    SELECT measure, measure_value AS number FROM order_measures_unpivot WHERE isfinite(number)
) USING (measure)
GROUP BY measure
