WITH readings AS (
    SELECT DISTINCT entity, year, name, value FROM observations JOIN indicator_catalog USING (code)
    WHERE dataset = 'population' AND year BETWEEN 1960 AND 2024 AND NOT isnan(value)
), agreed AS (
    SELECT * FROM readings
    ANTI JOIN (SELECT entity, year FROM readings GROUP BY entity, year, name HAVING count(*) > 1) USING (entity, year)
)
SELECT * FROM agreed
PIVOT (max(value) FOR name IN (female_population, male_population, rural_population, total_population, urban_population)
       GROUP BY entity, year)
