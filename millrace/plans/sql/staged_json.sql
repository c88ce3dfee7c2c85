-- The staged payloads with their body as a document, which is null unless the body is valid JSON.
SELECT *, try_cast(body AS JSON) AS document FROM raw_payloads
