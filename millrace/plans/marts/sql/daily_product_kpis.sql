-- Units sold and the best-selling category and product per day.
WITH named AS (
    SELECT order_day, quantity, total_price, category, product_name
    FROM sold_lines line
    LEFT JOIN products_raw product ON line.product_id = product.product_id
        AND catalog_date <= order_day
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY catalog_date DESC, line_no DESC) = 1
), summed AS (
    SELECT *, sum(total_price) OVER (PARTITION BY order_day, category) AS category_revenue,
        sum(total_price) OVER (PARTITION BY order_day, product_name) AS product_revenue
    FROM named
)
SELECT order_day AS analytics_date, sum(quantity)::BIGINT AS total_products_sold,
    first(category ORDER BY category_revenue DESC, category) FILTER (category <> '')
        AS top_category,
    first(product_name ORDER BY product_revenue DESC, product_name) FILTER (product_name <> '')
        AS top_product
FROM summed
GROUP BY order_day
