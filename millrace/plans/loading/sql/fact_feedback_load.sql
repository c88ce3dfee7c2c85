-- Dated reviews with the customer version valid on the review's day, but not its key.
SELECT DISTINCT feedback_id, review.customer_id, effective_date AS customer_since,
    order_id, strftime(feedback_date, '%Y%m%d')::INT AS date_key,
    if(rating BETWEEN 1 AND 5, rating::TEXT::DECIMAL(3, 2), NULL) AS rating,
    category AS feedback_category, length(comment_text)::INT AS comment_length
FROM feedback_docs review
LEFT JOIN customer_versions customer ON review.customer_id = customer.customer_id
    AND feedback_date::DATE BETWEEN effective_date AND expiration_date
WHERE feedback_date IS NOT NULL
