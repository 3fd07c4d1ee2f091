-- The counts that approx_entity_coverage estimates.
SELECT code, coalesce(year::VARCHAR, 'all') AS period, count(*) AS n_rows, count(DISTINCT entity) AS n_entities
FROM observations WHERE NOT isnan(value) AND year BETWEEN 1960 AND 2025
GROUP BY GROUPING SETS ((code, year), (code))
