-- uses: file_cells, file_columns, file_years
WITH named AS MATERIALIZED (
    SELECT file_path, row_no, column_name, value FROM file_cells JOIN file_columns USING (file_path, ordinal)
    WHERE column_name <> 'year' AND value IS NOT NULL
)
SELECT entity, dataset, row_no, column_name, year, value FROM named JOIN file_years USING (file_path, row_no)
