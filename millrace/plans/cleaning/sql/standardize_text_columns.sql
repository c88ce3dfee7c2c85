-- The standard spellings of each name, the two halves of the email and a contact line.
WITH stripped AS (
    SELECT *, list_transform(
        [full_name, string_split(email, '@')[1], string_split(email, '@')[2]],
        lambda text: regexp_replace(text, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
    ) AS texts
    FROM customers_raw
)
SELECT line_no, upper(texts[1]) AS name_upper,
    array_to_string(list_transform(
        regexp_extract_all(texts[1], '\pL+|\PL+'), lambda run: upper(run[1]) || lower(run[2:])
    ), '') AS name_title,
    regexp_replace(lower(full_name), '[\t-\r\x85\pZ]', '', 'g') AS name_compact,
    regexp_replace(full_name, '[^a-zA-Z0-9\t-\r\x85\pZ]', '', 'g') AS name_ascii,
    texts[2] AS email_user, texts[3] AS email_domain,
    concat_ws(', ', full_name, city, phone) AS contact
FROM stripped
