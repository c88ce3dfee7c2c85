-- Each customer row's filled share, passed share and score.
SELECT line_no, customer_id,
    list_count([email, age::TEXT, city]) / 3 AS filled_share,
    (has_email::INT + if(age BETWEEN 0 AND 120, 1, 0)) / 2 AS passed_share,
    50 * (filled_share + passed_share) AS quality_score
FROM customer_file
