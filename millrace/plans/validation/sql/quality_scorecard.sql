-- Completeness, key uniqueness, validity and the score of each flat file.
WITH judged AS (
    SELECT 'customers_raw' AS dataset, [customer_id::TEXT] AS row_key,
        has_email AND age BETWEEN 0 AND 120 AS is_valid,
        [row_key[1], email, full_name, age::TEXT, city, gender, phone, registration_date::TEXT]
            AS cells
    FROM customer_file
    UNION ALL
    SELECT 'orders_raw', [order_id::TEXT],
        status IN ('pending', 'shipped', 'completed', 'cancelled') AND amount > 0,
        list_value(UNPACK(COLUMNS(* EXCLUDE (line_no))::TEXT))
    FROM (
        SELECT * REPLACE (
            if(isnan(price), NULL, price) AS price, if(isnan(amount), NULL, amount) AS amount
        )
        FROM orders_raw
    )
    UNION ALL
    SELECT 'products_raw', [product_id::TEXT, catalog_date::TEXT], price >= 0.01 AND stock >= 0,
        list_value(UNPACK(COLUMNS(* EXCLUDE (line_no))::TEXT))
    FROM (SELECT * REPLACE (if(isnan(price), NULL, price) AS price) FROM products_raw)
    UNION ALL
    SELECT 'sales_raw', [transaction_id], price >= 0.01 AND sale_date <= DATE '2025-06-30',
        list_value(UNPACK(COLUMNS(* EXCLUDE (line_no))::TEXT))
    FROM (SELECT * REPLACE (if(isnan(price), NULL, price) AS price) FROM sales_raw)
), cards AS (
    SELECT dataset, count(cells) AS total_records,
        coalesce(avg(list_count(cells) / len(cells)), 0) AS completeness,
        coalesce(count(DISTINCT row_key) / nullif(total_records, 0), 0) AS uniqueness,
        coalesce(count(*) FILTER (is_valid) / nullif(total_records, 0), 0) AS validity,
        0.4 * completeness + 0.3 * uniqueness + 0.3 * validity AS quality_score
    FROM unnest(['customers_raw', 'orders_raw', 'products_raw', 'sales_raw']) listed(dataset)
    LEFT JOIN judged USING (dataset)
    GROUP BY dataset
)
SELECT *, avg(quality_score) OVER () AS overall_score FROM cards
