WITH split AS (
    SELECT doc_id, coalesce(text, '') AS content,
        regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(content, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, place
    FROM (
        SELECT doc_id, place,
            list(word) OVER (
                PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
            ) AS phrase
        FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split)
    )
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
),
repeated AS (
    SELECT doc_id, count(DISTINCT covered) AS covered_words
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS covered FROM windows)
    GROUP BY doc_id
)
SELECT doc_id,
    len(words) AS n_words,
    length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered_words, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN repeated USING (doc_id)
