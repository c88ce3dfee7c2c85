-- The reviews about promotions, open complaints or damage without an order.
SELECT DISTINCT feedback_id, rating, tags,
    coalesce(list_has_all(tags, ['new', 'sale']), false) AS is_promo,
    coalesce(list_contains(tags, 'negative') AND category IN ('delivery', 'quality'), false)
        AND status IS DISTINCT FROM 'resolved' AS is_open_complaint,
    order_id IS NULL AND coalesce(regexp_matches(comment_text, '(?i)broken|сломано'), false)
        AS is_unlinked_damage
FROM feedback_docs
WHERE is_promo OR is_open_complaint OR is_unlinked_damage
