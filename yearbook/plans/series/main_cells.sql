-- The latest cells of the main dataset, under their catalog names.
-- uses: latest_cells
SELECT entity, name AS column_name, year, value
FROM latest_cells JOIN indicator_catalog USING (code)
WHERE dataset = 'main' AND year BETWEEN 1960 AND 2025
