-- A code that differs from earlier ones only in case gets an underscore for each of them.
-- uses: latest_cells
WITH cells AS (SELECT * FROM latest_cells WHERE year BETWEEN 1960 AND 2025)
SELECT entity, year, column_name, value AS csv_value, value AS sql_value, table_name, non_null_count, q50
FROM cells
JOIN (
    SELECT code, code || repeat('_', row_number() OVER (PARTITION BY lower(code) ORDER BY code) - 1) AS column_name,
           'all_series_' || ((row_number() OVER (ORDER BY code) + 999) // 1000) AS table_name,
           count(*) AS non_null_count, quantile_cont(value, 0.5) AS q50
    FROM cells GROUP BY code
) USING (code)
