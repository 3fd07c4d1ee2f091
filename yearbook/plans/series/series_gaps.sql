SELECT entity, code, year + 1 AS gap_start, next_year - 1 AS gap_end, next_year - year - 1 AS n_years
FROM (
    SELECT *, lead(year) OVER (PARTITION BY entity, code ORDER BY year) AS next_year
    FROM observations WHERE NOT isnan(value) AND year BETWEEN 1960 AND 2025
)
WHERE next_year > year + 1
