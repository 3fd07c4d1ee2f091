-- Each response once, with its body as JSON if it succeeded and is wholly valid.
SELECT *, CASE WHEN status < 400 AND json_valid(body) THEN body::JSON END AS doc
FROM (SELECT DISTINCT * FROM payloads)
