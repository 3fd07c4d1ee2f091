SELECT provider, entity, code, page, strlen(body) AS n_bytes, sha256(body) AS body_sha256
FROM payloads
WHERE status = 200 AND body <> ''
QUALIFY row_number() OVER (PARTITION BY provider, entity, code, page ORDER BY fetched_at DESC, response_id DESC) = 1
