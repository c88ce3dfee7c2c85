WITH texts AS MATERIALIZED (
    SELECT doc_id, encode(coalesce(text, '')) AS raw, hex(raw) AS digits,
        octet_length(raw) AS n_bytes
    FROM documents
),
repeated AS (
    SELECT doc_id, start
    FROM (
        SELECT doc_id, unnest(range(n_bytes - 399)) AS start,
            unnest([md5_number(raw[n + 1 : n + 400]) FOR n IN range(n_bytes - 399)]) AS digest
        FROM texts
    )
    QUALIFY count(*) OVER (PARTITION BY digest) > 1
),
gaps AS (
    SELECT doc_id, start AS gap_end,
        lag(start + 400) OVER (PARTITION BY doc_id ORDER BY start) AS gap_start
    FROM repeated
    QUALIFY gap_start IS NULL OR gap_start < gap_end
),
before_last_run AS (
    SELECT doc_id, count(*) AS spans,
        string_agg(digits[2 * coalesce(gap_start, 0) + 1 : 2 * gap_end], '' ORDER BY gap_end)
            AS head
    FROM gaps JOIN texts USING (doc_id)
    GROUP BY doc_id
),
kept AS (
    SELECT doc_id, n_bytes, coalesce(spans, 0) AS n_spans,
        unhex(concat(head, digits[2 * coalesce(last_end, 0) + 1 :])) AS content
    FROM texts
    LEFT JOIN before_last_run USING (doc_id)
    LEFT JOIN (SELECT doc_id, max(start) + 400 AS last_end FROM repeated GROUP BY doc_id)
        USING (doc_id)
),
phrases AS (
    SELECT doc_id, place, md5_number(array_to_string(list(word) OVER phrase, ' ')) AS digest
    FROM (
        SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place
        FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
    )
    WINDOW phrase AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER phrase = 50
),
passages AS (
    SELECT doc_id, sum(new_words)::BIGINT AS n_words
    FROM (
        SELECT doc_id,
            least(50, place - lag(place) OVER (PARTITION BY doc_id ORDER BY place)) AS new_words
        FROM (SELECT doc_id, place FROM phrases QUALIFY count(*) OVER (PARTITION BY digest) > 1)
    )
    GROUP BY doc_id
)
SELECT doc_id, n_bytes, n_bytes - octet_length(content) AS n_removed, n_spans,
    sha256(content) AS kept_sha256, coalesce(n_words, 0) AS n_passage_words,
    n_words IS NOT NULL AS has_repeated_passage
FROM kept LEFT JOIN passages USING (doc_id)
