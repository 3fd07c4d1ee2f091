-- uses: panel_cells
SELECT entity, year, column_name, value FROM panel_cells WHERE dtype = 'double' AND value IS NOT NULL
