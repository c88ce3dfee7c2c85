-- Valid and invalid order rows per rule.
WITH flags AS (
    SELECT status IN ('pending', 'shipped', 'completed', 'cancelled') AS allowed_status,
        amount > 0 AS positive_amount,
        abs(amount - quantity * price) < 0.005 AS amount_matches,
        order_date <= DATE '2025-06-30' AS not_in_future,
        delivery_date > order_date AS delivered_after_order,
        allowed_status AND positive_amount AND amount_matches AND not_in_future
            AND delivered_after_order AS "all"
    FROM order_file
)
SELECT check_name, valid_rows, n - valid_rows AS invalid_rows,
    coalesce(valid_rows / nullif(n, 0), 0) AS pass_rate
FROM (
    UNPIVOT (SELECT count(*) AS n, count(nullif(COLUMNS(*), false)) FROM flags)
    ON COLUMNS(* EXCLUDE (n)) INTO NAME check_name VALUE valid_rows
)
