-- uses: ingest_responses
WITH wide AS (
    SELECT * FROM ingest_responses
    PIVOT (max(value) FOR column_name IN (
        population_total, population_female_pct, life_expectancy, fertility_rate, urban_population_pct,
        age_0_14_pct AS youth_population_pct, age_15_64_pct AS working_age_population_pct,
        age_65_plus_pct AS elderly_population_pct, gdp_per_capita_usd, poverty_national, unemployment_rate,
        literacy_rate, secondary_enrollment, physicians_per_1000, electricity_access_pct, energy_use_per_capita,
        co2_emissions_per_capita, net_migration, female_population, male_population, urban_population,
        rural_population, infant_mortality, consumption_gdp_pct, exports_gdp_pct, imports_gdp_pct,
        health_expenditure_per_capita, basic_water_access_pct, who_life_expectancy, who_infant_mortality,
        who_obesity_rate, who_physicians_per_10k, who_tobacco_use
    ) GROUP BY entity, year)
), warnings AS (
    SELECT entity, (33 - count(*) FILTER (2 * n_values >= n_rows))::INT AS n_warnings
    FROM (SELECT entity, column_name, count(*) AS n_values FROM ingest_responses GROUP BY ALL)
    JOIN (SELECT entity, count(*) AS n_rows FROM wide GROUP BY ALL) USING (entity)
    GROUP BY entity
)
SELECT * FROM wide JOIN warnings USING (entity)
