-- uses: latest_cells
WITH cells AS (
    SELECT entity, year, name, value, max(fetched_at) OVER (PARTITION BY entity, year) AS updated_at
    FROM latest_cells JOIN indicator_catalog USING (code)
    WHERE dataset = 'wb_extended' AND year BETWEEN 1960 AND 2025
)
SELECT * EXCLUDE (updated_at), updated_at FROM cells
PIVOT (max(value) FOR name IN (
    female_population, male_population, urban_population, rural_population, infant_mortality, consumption_gdp_pct,
    exports_gdp_pct, imports_gdp_pct, health_expenditure_per_capita, basic_water_access_pct
) GROUP BY entity, year, updated_at)
