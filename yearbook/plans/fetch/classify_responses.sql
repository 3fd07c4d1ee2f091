-- uses: parsed_responses, response_items
SELECT response_id, provider,
       CASE WHEN status IS NULL OR status IN (429, 500, 502, 503, 504) THEN 'retryable'
            WHEN status >= 400 THEN 'failed'
            WHEN doc IS NULL THEN 'malformed'
            WHEN usable > 0 THEN 'ok'
            ELSE 'empty' END AS outcome,
       coalesce(usable, 0) AS n_usable, coalesce(valued - usable, 0) AS n_rejected
FROM parsed_responses
LEFT JOIN (
    SELECT response_id, count(year + value) AS usable, count(value_text) AS valued FROM response_items GROUP BY ALL
) USING (response_id)
