-- The records in the first good answer to each request for posts.
WITH answers AS (
    SELECT request_id, coalesce(document -> '/data', document) AS content
    FROM staged_json WHERE source_name = 'posts' AND http_status = 200
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY payload_id) = 1
), listed AS (
    SELECT request_id, if(json_type(content) = 'OBJECT', [content], content -> '$[*]') AS posts
    FROM answers
)
SELECT request_id, record_no::INT AS record_no,
    if(json_type(post, '/userId') LIKE '%BIGINT', try_cast(post ->> '/userId' AS BIGINT), NULL)
        AS user_id,
    if(json_type(post, '/id') LIKE '%BIGINT', try_cast(post ->> '/id' AS BIGINT), NULL) AS post_id,
    if(json_type(post, '/title') = 'VARCHAR', post ->> '/title', NULL) AS title,
    if(json_type(post, '/body') = 'VARCHAR', post ->> '/body', NULL) AS body
FROM (SELECT *, unnest(posts) AS post, generate_subscripts(posts, 1) AS record_no FROM listed)
