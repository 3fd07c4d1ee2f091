-- uses: latest_cells
WITH neighbours AS (
    SELECT entity, code, year, value,
           coalesce(lag(value) OVER series, lead(value, 2) OVER series) AS one,
           coalesce(lead(value) OVER series, lag(value, 2) OVER series) AS other
    FROM latest_cells WHERE year BETWEEN 1960 AND 2025
    WINDOW series AS (PARTITION BY entity, code ORDER BY year)
)
SELECT *, if(factor < 0, 'sign', 'unit') AS kind
FROM (
    SELECT entity, code, year, value, one / 2 + other / 2 AS expected,
           if(value / expected < 0, -1, pow(10, round_even(log10(abs(value / expected)), 0))) AS factor
    FROM neighbours
    WHERE value / expected <> 0 AND expected <> 0 AND 2 * abs(one - expected) <= 0.25 * abs(expected)
)
WHERE factor <> 1 AND abs(value / expected / factor - 1) <= 0.25
