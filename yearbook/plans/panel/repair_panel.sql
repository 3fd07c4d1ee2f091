WITH cells AS (
    SELECT * FROM (SELECT * EXCLUDE (provisional, note) FROM panel WHERE year BETWEEN 1960 AND 2025)
    UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (entity, year))))
), settled AS (
    SELECT entity, column_name, year, max(value) AS value
    FROM cells c
    WHERE isfinite(value) AND NOT EXISTS (
        SELECT 1 FROM range_rules r
        WHERE r.severity = 'issue' AND r.column_name = c.column_name
          AND (NOT isnan(r.lo) AND c.value < r.lo OR c.value > r.hi))
    GROUP BY ALL
), stretches AS (
    SELECT entity, column_name, year AS from_year, value AS from_value,
           coalesce(lead(year) OVER series, year + 1) AS to_year, lead(value) OVER series AS to_value
    FROM settled WINDOW series AS (PARTITION BY entity, column_name ORDER BY year)
), years AS (
    SELECT *, (year - from_year) / (to_year - from_year) AS share
    FROM (SELECT *, unnest(range(from_year, to_year))::INT AS year FROM stretches)
)
SELECT entity, column_name, year, if(share = 0, from_value, from_value * (1 - share) + to_value * share) AS value,
       share > 0 AS is_filled
FROM years
