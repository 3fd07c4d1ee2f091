-- uses: main_cells
SELECT entity, column_name, year, n_values, mean_value + slope * (year - mean_year) AS forecast
FROM (
    SELECT entity, column_name, count(*) AS n_values, regr_slope(value, main_cells.year) AS slope,
           avg(value) AS mean_value, avg(main_cells.year) AS mean_year,
           unnest(generate_series(max(main_cells.year) + 1, max(main_cells.year) + 5))::INT AS year
    FROM main_cells GROUP BY entity, column_name HAVING count(*) >= 2
)
