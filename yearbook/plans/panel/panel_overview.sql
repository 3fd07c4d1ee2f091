SELECT entity, count(*) AS n_rows, (SELECT count(*) - 1 FROM (DESCRIBE panel))::INT AS n_columns,
       min(year) AS min_year, max(year) AS max_year
FROM panel GROUP BY entity
