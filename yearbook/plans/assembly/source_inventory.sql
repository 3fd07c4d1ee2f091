-- uses: file_cells
SELECT entity, dataset, (count(*) FILTER (row_no = 0))::INT AS n_columns, coalesce(max(row_no), 0)::BIGINT AS n_rows,
       CASE WHEN count(file_path) = 0 THEN 'absent'
            WHEN coalesce(max(row_no), 0) = 0 THEN 'empty'
            WHEN bool_or(row_no = 0 AND text = 'year') THEN 'loaded'
            ELSE 'no_year' END AS state
FROM (SELECT DISTINCT entity, unnest(['wb_main', 'wb_extended', 'who']) AS dataset FROM source_files)
LEFT JOIN source_files USING (entity, dataset)
LEFT JOIN (SELECT file_path, row_no, text FROM file_cells) USING (file_path)
GROUP BY entity, dataset
