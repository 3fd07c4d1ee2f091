-- The data rows whose year is readable.
-- uses: file_cells, file_columns
SELECT file_path, entity, dataset, row_no, value::INT AS year
FROM file_cells JOIN file_columns USING (file_path, entity, dataset, ordinal)
WHERE column_name = 'year' AND regexp_full_match(text, '[0-9]{1,4}(\.0)?')
