-- uses: panel_cells
SELECT column_name, ordinal + 1 AS ordinal,
       CASE dtype WHEN 'int' THEN 'INTEGER'
                  WHEN 'boolean' THEN 'BOOLEAN'
                  WHEN 'string' THEN if(max(length(text)) > 255, 'TEXT', 'VARCHAR(255)')
                  ELSE if(max(round(abs(value), 4)) FILTER (isfinite(value)) >= 1e8, 'DECIMAL(38,4)', 'DECIMAL(12,4)')
       END AS sql_type,
       if(bool_or(is_null), 'NULL', 'NOT NULL') AS nullability
FROM (
    SELECT * FROM panel_cells
    UNION ALL BY NAME
    SELECT 'entity' AS column_name, 0 AS ordinal, 'string' AS dtype, entity AS text, false AS is_null FROM panel
)
GROUP BY column_name, ordinal, dtype
