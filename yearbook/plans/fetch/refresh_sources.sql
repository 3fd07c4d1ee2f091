-- uses: usable_items, current_series_values
WITH old_values AS (
    SELECT provider, entity, code, year, avg(value) AS old_value
    FROM usable_items
    JOIN (
        SELECT provider, entity, code, request_id FROM payloads
        WHERE status < 400 AND fetched_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
        QUALIFY row_number() OVER (PARTITION BY provider, entity, code ORDER BY fetched_at DESC, response_id DESC) = 1
    ) USING (provider, entity, code, request_id)
    WHERE fetched_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
    GROUP BY ALL
)
SELECT entity, year, name AS column_name, old_value, value AS new_value,
       CASE WHEN old_value IS NULL THEN 'added'
            WHEN value IS NULL THEN 'removed'
            WHEN abs(value - old_value) > 1e-9 * greatest(abs(value), abs(old_value)) THEN 'revised'
            ELSE 'unchanged' END AS change
FROM (SELECT * FROM old_values FULL JOIN current_series_values USING (provider, entity, code, year))
JOIN indicator_catalog USING (provider, code)
WHERE dataset = 'wb_main' AND year BETWEEN 1960 AND 2025
