-- uses: panel_cells
SELECT entity, 'duplicate_year' AS rule, 'year' AS column_name, 'issue' AS severity,
       count(*) - count(DISTINCT year) AS n_bad, NULL::DOUBLE AS observed
FROM panel GROUP BY entity HAVING n_bad > 0
UNION ALL
SELECT entity, 'mostly_missing', column_name, 'warning', count(*) - count(text),
       100 * (count(*) - count(text)) / count(*)
FROM panel_cells GROUP BY entity, column_name HAVING 2 * count(text) < count(*)
UNION ALL
SELECT entity, rule, column_name, severity, count(*),
       CASE rule WHEN 'early_year' THEN min(value) WHEN 'future_year' THEN max(value) END
FROM panel_cells
JOIN (VALUES
    ('negative_population', 'total_population', 0, NULL, 'issue'),
    ('negative_gdp', 'gdp_per_capita_usd', 0, NULL, 'issue'),
    ('literacy_range', 'literacy_rate', 0, 100, 'issue'),
    ('early_year', 'year', 1950, NULL, 'warning'),
    ('future_year', 'year', NULL, 2025, 'warning'),
    ('high_population', 'total_population', NULL, 200000000, 'warning')
) AS bounds(rule, column_name, lo, hi, severity) USING (column_name)
WHERE value < lo OR value > hi
GROUP BY entity, rule, column_name, severity
