-- uses: latest_cells
SELECT c.entity, c.code, c.year, c.value, p.value AS previous_value,
       100 * (c.value - p.value) / nullif(abs(p.value), 0) AS growth_pct
FROM latest_cells c JOIN latest_cells p ON p.entity = c.entity AND p.code = c.code AND p.year = c.year - 1
WHERE c.year BETWEEN 1961 AND 2025
