-- uses: panel_cells
SELECT column_name, ordinal, dtype, count(text) AS non_null_count,
       round_even(10000 * (count(*) - count(text)) / count(*), 0) / 100 AS null_pct,
       round_even(1000 * count(text) / count(*), 0) / 10 AS non_null_pct,
       coalesce(any_value(description), '') AS description
FROM panel_cells LEFT JOIN column_descriptions USING (column_name)
GROUP BY column_name, ordinal, dtype
