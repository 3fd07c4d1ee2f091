WITH readings AS (
    SELECT entity, code, year, fetched_at, max(value) AS value FROM observations WHERE isfinite(value) GROUP BY ALL
), changes AS (
    SELECT * FROM readings
    QUALIFY value IS DISTINCT FROM lag(value) OVER (PARTITION BY entity, code, year ORDER BY fetched_at)
)
SELECT entity, code, year, (row_number() OVER cell)::INT AS version, value, fetched_at AS valid_from,
       lead(fetched_at) OVER cell AS valid_to
FROM changes WINDOW cell AS (PARTITION BY entity, code, year ORDER BY fetched_at)
