-- Missing amounts filled from the nearest earlier one, the nearest later one, and the line between.
WITH points AS (
    SELECT line_no, row_number() OVER (ORDER BY line_no) AS place,
        CASE WHEN amount IS NOT NULL THEN {'place': place, 'amount': amount} END AS point
    FROM order_file
), neighbours AS (
    SELECT line_no, place,
        last_value(point IGNORE NULLS) OVER (ORDER BY line_no) AS earlier,
        last_value(point IGNORE NULLS) OVER (ORDER BY line_no DESC) AS later
    FROM points
)
SELECT line_no, earlier.amount AS forward_amount, later.amount AS backward_amount,
    earlier.amount + coalesce(
        (later.amount - earlier.amount) / nullif(later.place - earlier.place, 0)
            * (place - earlier.place),
        0
    ) AS interpolated_amount
FROM neighbours
