-- uses: latest_cells
SELECT entity, code, year, value, fetched_at,
       CASE WHEN earlier IS NULL THEN 'inserted' WHEN earlier <> value THEN 'updated' ELSE 'unchanged' END AS action
FROM latest_cells
LEFT JOIN (
    SELECT entity, code, year, value AS earlier FROM observations
    WHERE isfinite(value) AND fetched_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY entity, code, year ORDER BY fetched_at DESC, value DESC) = 1
) USING (entity, code, year)
