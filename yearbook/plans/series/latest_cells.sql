-- Each cell's newest finite value, the largest on ties.
SELECT entity, code, year, value, fetched_at FROM observations WHERE isfinite(value)
QUALIFY row_number() OVER (PARTITION BY entity, code, year ORDER BY fetched_at DESC, value DESC) = 1
