-- uses: panel_cells
SELECT entity, column_name, year, max(value) AS value, format('{:,.2f}', max(value)) AS display
FROM (SELECT * FROM panel_cells QUALIFY year = max(year) OVER (PARTITION BY entity))
WHERE dtype = 'double' AND isfinite(value)
GROUP BY entity, column_name, year
