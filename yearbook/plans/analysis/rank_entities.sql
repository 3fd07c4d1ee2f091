-- uses: main_cells
SELECT column_name, year, entity, value, rank() OVER (PARTITION BY column_name, year ORDER BY value DESC) AS rank,
       count(*) OVER (PARTITION BY column_name, year) AS n_entities
FROM main_cells
