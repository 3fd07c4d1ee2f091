SELECT r.request_id, r.provider, r.entity, r.code, count(DISTINCT response_id) AS n_timely
FROM series_requests r
LEFT JOIN payloads p
    ON p.request_id = r.request_id AND epoch_us(fetched_at) - epoch_us(requested_at) BETWEEN 0 AND 30000000
GROUP BY ALL
HAVING count(*) FILTER (status < 400) = 0
