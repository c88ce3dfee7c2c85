-- Quintile scores of recency, frequency and monetary value, and the segment of their sum.
WITH measured AS (
    SELECT customer_id, (DATE '2025-07-01' - last_purchase_date)::INT AS recency,
        total_purchases AS frequency, total_amount_spent AS monetary
    FROM crm_typed_load
    WHERE recency >= 0 AND frequency >= 0 AND monetary >= 0
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score,
    concat(r_score, f_score, m_score) AS rfm_score,
    r_score + f_score + m_score AS rfm_total,
    CASE WHEN rfm_total >= 13 THEN 'Champions' WHEN rfm_total >= 10 THEN 'Loyal'
        WHEN rfm_total >= 7 THEN 'Potential' WHEN rfm_total >= 5 THEN 'At Risk' ELSE 'Lost'
    END AS segment
FROM measured
