-- The first position of each header name, in the files that have a year column.
-- uses: file_cells
SELECT file_path, entity, dataset, text AS column_name, min(ordinal) AS ordinal
FROM file_cells
WHERE row_no = 0 AND file_path IN (SELECT file_path FROM file_cells WHERE row_no = 0 AND text = 'year')
GROUP BY ALL
