-- uses: latest_cells
SELECT *
FROM (
    SELECT entity, year, name, value FROM latest_cells
    LEFT JOIN (SELECT code, name FROM indicator_catalog WHERE dataset = 'population') USING (code)
    WHERE year BETWEEN 1960 AND 2025
)
PIVOT (max(value) FOR name IN (
    'female_population', 'male_population', 'total_population', 'urban_population', 'rural_population'
))
