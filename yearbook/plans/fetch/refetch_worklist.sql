-- uses: parsed_responses
WITH newest AS (
    SELECT provider, entity, code, request_id FROM series_requests
    QUALIFY row_number() OVER (PARTITION BY provider, entity, code ORDER BY requested_at DESC, request_id DESC) = 1
), answered_pages AS (
    SELECT request_id, page, coalesce(bool_or(status < 400), false) AS done,
           bool_or(status IS NULL OR status IN (429, 500, 502, 503, 504)) AS troubled,
           max(try_cast(json_extract_string(doc, '$[0].pages') AS BIGINT)) AS n_pages
    FROM parsed_responses GROUP BY ALL
), progress AS (
    SELECT request_id, list(page) AS seen, min(page) FILTER (troubled AND NOT done) AS to_retry,
           coalesce(max(n_pages), 0) AS n_pages
    FROM answered_pages GROUP BY ALL
), judged AS (
    SELECT *, list_min(list_filter(generate_series(1, n_pages), lambda p: NOT list_contains(seen, p))) AS absent
    FROM newest LEFT JOIN progress USING (request_id)
)
SELECT provider, entity, code, request_id,
       CASE WHEN seen IS NULL THEN 'unanswered'
            WHEN to_retry IS NOT NULL THEN 'retryable'
            WHEN provider = 'wb' AND absent IS NOT NULL THEN 'missing_pages' END AS reason,
       coalesce(to_retry, absent, 1)::INT AS next_page
FROM judged WHERE reason IS NOT NULL
