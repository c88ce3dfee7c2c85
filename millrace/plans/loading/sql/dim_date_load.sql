-- The calendar from 2020 through 2030, with the orders of each day.
WITH days AS (
    SELECT range::DATE AS full_date FROM range(DATE '2020-01-01', DATE '2031-01-01', INTERVAL 1 DAY)
)
SELECT strftime(full_date, '%Y%m%d')::INT AS date_key, full_date,
    dayofweek(full_date)::INT AS day_of_week, dayname(full_date) AS day_name,
    day(full_date)::INT AS day_of_month, dayofyear(full_date)::INT AS day_of_year,
    week(full_date)::INT AS week_of_year, month(full_date)::INT AS "month",
    monthname(full_date) AS month_name, quarter(full_date)::INT AS "quarter",
    year(full_date)::INT AS "year", isodow(full_date) >= 6 AS is_weekend, false AS is_holiday,
    year(full_date)::INT AS fiscal_year, quarter(full_date)::INT AS fiscal_quarter,
    count(order_id) AS order_count
FROM days
LEFT JOIN current_orders ON order_date::DATE = full_date
GROUP BY full_date
