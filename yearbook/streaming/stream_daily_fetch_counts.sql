SELECT provider, make_timestamp(epoch_us(fetched_at))::DATE AS day, count(*) AS n_responses,
       count(*) FILTER (status < 400) AS n_succeeded,
       count(*) FILTER (status IS NULL OR status IN (429, 500, 502, 503, 504)) AS n_retryable,
       count(*) FILTER (status >= 400 AND status NOT IN (429, 500, 502, 503, 504)) AS n_failed
FROM (SELECT DISTINCT response_id, provider, fetched_at, status FROM payloads)
GROUP BY ALL
