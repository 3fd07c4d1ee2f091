SELECT entity, code, year, count(*) AS n_values, avg(value) AS mean_value, min(value) AS min_value,
       max(value) AS max_value
FROM observations WHERE isfinite(value) GROUP BY ALL
