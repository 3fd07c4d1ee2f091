-- uses: catalogued_values
SELECT entity, column_name, min(year) AS min_year, max(year) AS max_year, count(*) AS n_values,
       arg_max(value, year) AS latest_value
FROM catalogued_values WHERE dataset = 'main' AND year BETWEEN 1960 AND 2024 GROUP BY ALL
