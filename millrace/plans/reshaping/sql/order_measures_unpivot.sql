-- One row per order row and measure.
SELECT line_no, order_id, 'quantity' AS measure, quantity::DOUBLE AS measure_value FROM order_file
UNION ALL SELECT line_no, order_id, 'price', price FROM order_file
UNION ALL SELECT line_no, order_id, 'amount', amount FROM order_file
