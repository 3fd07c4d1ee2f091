-- Every cell of the panel but the entity: its text, null if missing, and its value if it is numeric.
-- uses: clean_panel
SELECT entity, row_year AS year, column_name, ordinal, dtype, nullif(cell, '') AS text,
       CASE WHEN dtype IN ('int', 'double') THEN cell::DOUBLE END AS value, cell IS NULL AS is_null
FROM (SELECT year AS row_year, COLUMNS(*)::VARCHAR FROM clean_panel)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (entity, row_year))))
JOIN (
    SELECT column_name, (row_number() OVER () - 1)::INT AS ordinal,
           CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' ELSE lower(column_type) END AS dtype
    FROM (DESCRIBE panel)
) USING (column_name)
