-- The rows that survive each of four ways to remove duplicates.
SELECT line_no, order_id,
    line_no = min(line_no) OVER same_order AS keep_first,
    line_no = max(line_no) OVER same_order AS keep_last,
    count(*) OVER same_order = 1 AS keep_only,
    line_no = min(line_no) OVER same_row AS keep_distinct
FROM orders_raw
WINDOW same_order AS (PARTITION BY order_id),
    same_row AS (
        PARTITION BY order_id, customer_id, product_id, quantity, if(isnan(price), NULL, price),
            if(isnan(amount), NULL, amount), status, order_date, delivery_date
    )
