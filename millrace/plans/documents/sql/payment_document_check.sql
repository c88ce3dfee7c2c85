-- Each payment's missing, null and wrongly typed fields.
WITH fields AS (
    SELECT payload_id, document, unnest(range(7)) AS place,
        unnest([
            'payment_id', 'order_id', 'amount/$numberDecimal', 'payment_date/$date', 'status',
            'created_at/$date', 'updated_at/$date'
        ]) AS path
    FROM staged_json WHERE source_name = 'payments'
), faults AS (
    SELECT *, split_part(path, '/', 1) AS field,
        field || CASE
            WHEN NOT json_exists(document, '/' || field) THEN if(place < 5, ':missing', NULL)
            WHEN json_type(document, '/' || field) = 'NULL' THEN ':null'
            WHEN field = 'order_id' AND json_type(document, '/order_id') LIKE '%BIGINT'
                AND try_cast(document ->> '/order_id' AS BIGINT) IS NOT NULL THEN NULL
            WHEN field <> 'order_id' AND json_type(document, '/' || path) = 'VARCHAR' THEN NULL
            ELSE ':type'
        END AS fault
    FROM fields
)
SELECT payload_id,
    if(any_value(json_type(document)) = 'OBJECT',
        coalesce(list(fault ORDER BY place) FILTER (fault IS NOT NULL), []),
        ['document:invalid']) AS violations,
    len(violations) = 0 AS is_valid
FROM faults
GROUP BY payload_id
