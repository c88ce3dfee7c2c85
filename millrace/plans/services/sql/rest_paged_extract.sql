-- The posts on each pull's pages, up to its first short or unanswered page.
WITH pages AS (
    SELECT pull_id, request.page_limit AS page_limit,
        coalesce(request.page_no, request.page_offset / request.page_limit + 1) AS page_no,
        coalesce(coalesce(document -> '/data', document) -> '$[*]', []) AS posts
    FROM staged_json
    WHERE source_name = 'posts' AND http_status = 200 AND request.page_limit > 0
        AND page_no = floor(page_no) AND page_no >= 1
    QUALIFY row_number() OVER (PARTITION BY pull_id, page_no ORDER BY payload_id) = 1
), reached AS (
    SELECT *, len(posts) < page_limit AS is_short FROM pages
    WINDOW so_far AS (PARTITION BY pull_id ORDER BY page_no)
    QUALIFY page_no = count(*) OVER so_far AND sum(is_short::INT) OVER so_far = is_short::INT
), listed AS (
    SELECT pull_id, page_no, unnest(posts) AS post, generate_subscripts(posts, 1) AS record_no,
        bool_or(is_short) OVER (PARTITION BY pull_id) AS is_complete
    FROM reached
)
SELECT pull_id, page_no::INT AS page_no, record_no::INT AS record_no,
    if(json_type(post, '/id') LIKE '%BIGINT', try_cast(post ->> '/id' AS BIGINT), NULL) AS post_id,
    if(json_type(post, '/userId') LIKE '%BIGINT', try_cast(post ->> '/userId' AS BIGINT), NULL)
        AS user_id,
    if(json_type(post, '/title') = 'VARCHAR', post ->> '/title', NULL) AS title,
    is_complete
FROM listed
