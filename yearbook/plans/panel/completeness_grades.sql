-- uses: panel_cells
SELECT entity, column_name, ordinal, count(text) AS non_null_count, 100 * count(text) / count(*) AS complete_pct,
       CASE WHEN 5 * count(text) > 4 * count(*) THEN 'OK' WHEN 2 * count(text) > count(*) THEN 'LOW'
           ELSE 'VERY LOW' END AS grade
FROM panel_cells GROUP BY entity, column_name, ordinal
