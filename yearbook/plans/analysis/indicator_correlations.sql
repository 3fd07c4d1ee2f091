WITH cells AS MATERIALIZED (
    SELECT row_id, column_name, ordinal, value
    FROM (SELECT row_number() OVER () AS row_id, * EXCLUDE (entity, year, provisional, note) FROM panel)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
    JOIN (SELECT column_name, row_number() OVER () AS ordinal FROM (DESCRIBE panel)) USING (column_name)
), paired AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b, isfinite(a.value) AND isfinite(b.value) AS is_used,
           if(is_used, a.value, NULL) AS x, if(is_used, b.value, NULL) AS y
    FROM cells a JOIN cells b ON a.row_id = b.row_id AND a.ordinal < b.ordinal
)
SELECT column_a, column_b, count(x) AS n_rows, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM paired GROUP BY column_a, column_b
