-- uses: latest_cells
SELECT entity, code, min(year) AS min_year, max(year) AS max_year, count(*) AS n_years,
       arg_max(value, year) AS latest_value, max(fetched_at) AS last_fetched_at
FROM latest_cells GROUP BY ALL
