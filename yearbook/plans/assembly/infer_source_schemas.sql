-- uses: file_cells
SELECT file_path, ordinal, column_name, count(text) AS n_values,
       CASE WHEN max(n_lines) = 0 OR count(value) < count(text) THEN 'string'
            WHEN count(*) FILTER (regexp_full_match(text, '[+-]?[0-9]{1,18}')) = max(n_lines) THEN 'bigint'
            ELSE 'double' END AS inferred_type
FROM (SELECT file_path, ordinal, text AS column_name FROM file_cells WHERE row_no = 0)
JOIN (SELECT file_path, max(row_no) AS n_lines FROM file_cells GROUP BY ALL) USING (file_path)
LEFT JOIN (SELECT * FROM file_cells WHERE row_no > 0 AND text NOT IN ('', 'NA', 'N/A', 'NaN', 'null'))
    USING (file_path, ordinal)
GROUP BY file_path, ordinal, column_name
