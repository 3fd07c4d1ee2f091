-- uses: panel_cells
SELECT rule, column_name, severity, count(value) AS n_checked, count(*) FILTER (bad) AS n_bad,
       count(DISTINCT entity) FILTER (bad) AS n_entities,
       min(value) FILTER (bad) AS min_bad, max(value) FILTER (bad) AS max_bad
FROM (SELECT *, value < lo OR value > hi AS bad FROM range_rules LEFT JOIN panel_cells USING (column_name))
GROUP BY ALL
