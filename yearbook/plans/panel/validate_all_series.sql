-- A code that differs from earlier ones only in case gets an underscore for each of them.
-- uses: latest_cells
WITH names AS (
    SELECT code, code || repeat('_', row_number() OVER (PARTITION BY lower(code) ORDER BY code) - 1) AS column_name
    FROM latest_cells GROUP BY code
), years AS (
    SELECT DISTINCT entity, year FROM latest_cells
), rules AS (
    SELECT DISTINCT rule, code, nullif(lo, 'nan'::DOUBLE) AS lo, hi, severity
    FROM range_rules JOIN indicator_catalog ON name = column_name
)
SELECT entity, 'mostly_missing' AS rule, column_name, 'warning' AS severity, n_rows - count(value) AS n_bad,
       100 * (n_rows - count(value)) / n_rows AS observed
FROM (SELECT entity, count(*) AS n_rows FROM years GROUP BY entity)
CROSS JOIN names
LEFT JOIN latest_cells USING (entity, code)
GROUP BY entity, column_name, n_rows HAVING 2 * count(value) < n_rows
UNION ALL
SELECT entity, 'early_year', 'year', 'warning', count(*), min(year) FROM years WHERE year < 1950 GROUP BY entity
UNION ALL
SELECT entity, 'future_year', 'year', 'warning', count(*), max(year) FROM years WHERE year > 2025 GROUP BY entity
UNION ALL
SELECT entity, rule, column_name, severity, count(*), NULL
FROM latest_cells JOIN rules USING (code) JOIN names USING (code)
WHERE value < lo OR value > hi
GROUP BY entity, rule, column_name, severity
