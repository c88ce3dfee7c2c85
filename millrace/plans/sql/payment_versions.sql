-- Every staged version of a payment document, as a typed row.
WITH fields AS (
    SELECT *, list_transform(
        json_extract(document, [
            '/_id/$oid', '/payment_id', '/status', '/amount/$numberDecimal',
            '/payment_date/$date', '/updated_at/$date'
        ]),
        lambda found: if(json_type(found) = 'VARCHAR', found ->> '$', NULL)
    ) AS texts
    FROM staged_json WHERE source_name = 'payments'
)
SELECT payload_id, received_at, texts[1] AS doc_id, texts[2] AS payment_id,
    if(json_type(document, '/order_id') LIKE '%BIGINT',
        try_cast(document ->> '/order_id' AS BIGINT), NULL) AS order_id,
    try_cast(texts[4] AS DECIMAL(12, 2)) AS amount,
    make_timestamp(epoch_us(try_cast(texts[5] AS TIMESTAMPTZ))) AS payment_date,
    texts[3] AS status,
    make_timestamp(epoch_us(try_cast(texts[6] AS TIMESTAMPTZ))) AS updated_at
FROM fields
WHERE doc_id IS NOT NULL
