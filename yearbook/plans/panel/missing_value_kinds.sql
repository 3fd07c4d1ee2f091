SELECT column_name, ordinal, dtype, count(is_cell) AS n_rows,
       count(is_cell) - count(cell) AS n_null,
       count(*) FILTER (isnan(number)) AS n_nan,
       count(*) FILTER (cell = '') AS n_empty,
       count(*) FILTER (isinf(number)) AS n_infinite,
       min(number) FILTER (isfinite(number)) AS min,
       max(number) FILTER (isfinite(number)) AS max,
       max(length(cell)) FILTER (dtype = 'string') AS longest
FROM (
    SELECT *, CASE WHEN dtype IN ('int', 'double') THEN cell::DOUBLE END AS number
    FROM (
        SELECT column_name, (row_number() OVER ())::INT AS ordinal,
               CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                                ELSE lower(column_type) END AS dtype
        FROM (DESCRIBE panel)
    )
    LEFT JOIN (
        SELECT column_name, cell, true AS is_cell
        FROM (SELECT COLUMNS(*)::VARCHAR FROM panel) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    ) USING (column_name)
)
GROUP BY column_name, ordinal, dtype
