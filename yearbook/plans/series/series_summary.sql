-- uses: latest_cells
SELECT entity, code, min(year) AS min_year, max(year) AS max_year, count(*) AS n_values,
       arg_max(value, year) AS latest_value
FROM latest_cells GROUP BY ALL
