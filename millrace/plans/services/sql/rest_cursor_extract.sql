-- The users on the pages that each pull reaches from its first page.
WITH RECURSIVE pages AS (
    SELECT pull_id, request.page_cursor AS page_cursor, document -> '$.data[*]' AS users,
        list_filter(
            json_extract(document, ['/next_cursor', '/next']),
            lambda found: json_type(found) = 'VARCHAR' AND (found ->> '$') <> ''
        )[1] ->> '$' AS next_cursor
    FROM staged_json WHERE source_name = 'users' AND http_status = 200
    QUALIFY row_number() OVER (PARTITION BY pull_id, page_cursor ORDER BY payload_id) = 1
        AND len(users) > 0
), reached AS (
    SELECT *, 1 AS page_no, []::TEXT[] AS used FROM pages WHERE page_cursor IS NULL
    UNION ALL
    SELECT pages.*, page_no + 1, list_append(used, pages.page_cursor)
    FROM reached JOIN pages
        ON pages.pull_id = reached.pull_id AND pages.page_cursor = reached.next_cursor
    WHERE NOT list_contains(used, pages.page_cursor)
)
SELECT pull_id, page_no, record_no::INT AS record_no,
    if(json_type(item, '/id') LIKE '%BIGINT', try_cast(item ->> '/id' AS BIGINT), NULL) AS user_id,
    if(json_type(item, '/email') = 'VARCHAR', item ->> '/email', NULL) AS email,
    if(json_type(item, '/name') = 'VARCHAR', item ->> '/name', NULL) AS full_name
FROM (SELECT *, unnest(users) AS item, generate_subscripts(users, 1) AS record_no FROM reached)
