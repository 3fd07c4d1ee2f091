-- uses: usable_items
SELECT provider, entity, code, year, avg(value) AS value, count(*) AS n_items, request_id
FROM usable_items
JOIN (
    SELECT provider, entity, code, request_id FROM payloads WHERE status < 400
    QUALIFY row_number() OVER (PARTITION BY provider, entity, code ORDER BY fetched_at DESC, response_id DESC) = 1
) USING (provider, entity, code, request_id)
GROUP BY ALL
