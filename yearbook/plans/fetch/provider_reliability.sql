WITH per_request AS (
    SELECT r.request_id, r.provider, requested_at, count(response_id) AS n_responses, max(attempt) AS attempts,
           min(fetched_at) FILTER (status < 400) AS succeeded_at,
           max(attempt) FILTER (status IS NULL OR status >= 400) AS last_bad_attempt
    FROM series_requests r LEFT JOIN payloads p ON p.request_id = r.request_id
    GROUP BY ALL
)
SELECT provider, date_trunc('month', make_timestamp(epoch_us(requested_at)))::DATE AS month,
       count(*) AS n_requests, count(*) FILTER (n_responses = 0) AS n_unanswered, count(succeeded_at) AS n_succeeded,
       count(*) FILTER (attempts > 1) AS n_retried, count(*) FILTER (last_bad_attempt >= 5) AS n_exhausted,
       avg((epoch_us(succeeded_at) - epoch_us(requested_at)) / 1e6) AS mean_wait_seconds
FROM per_request GROUP BY ALL
