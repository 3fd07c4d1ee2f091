-- uses: catalogued_values
WITH cells AS (
    SELECT entity, year, dataset, value,
           if(dataset <> 'main' AND column_name IN (SELECT name FROM indicator_catalog c WHERE c.dataset = 'main'),
              column_name || '_' || dataset, column_name) AS published
    FROM catalogued_values
    WHERE dataset IN ('main', 'population', 'expenditure', 'housing', 'education_health') AND year BETWEEN 1960 AND 2024
), spine AS (
    SELECT entity, unnest(generate_series(1960, 2024))::INT AS year
    FROM cells GROUP BY entity HAVING NOT bool_or(dataset = 'main')
)
SELECT *, total_population * gdp_per_capita_usd AS total_gdp_usd
FROM (SELECT * FROM cells UNION ALL BY NAME SELECT * FROM spine)
PIVOT (max(value) FOR published IN (
    population_total AS total_population, population_female_pct AS female_population_pct, life_expectancy,
    fertility_rate, urban_population_pct, age_0_14_pct AS youth_population_pct,
    age_15_64_pct AS working_age_population_pct, age_65_plus_pct AS elderly_population_pct, gdp_per_capita_usd,
    poverty_national, unemployment_rate, literacy_rate, secondary_enrollment, physicians_per_1000,
    electricity_access_pct, energy_use_per_capita, co2_emissions_per_capita, net_migration, hospital_beds_per_1000,
    female_headed_households_pct, female_population, male_population, rural_population, urban_population,
    consumption_gdp_pct, exports_gdp_pct, health_expenditure_per_capita, imports_gdp_pct, infant_mortality,
    arable_land_pct, basic_water_access_pct, co2_emissions_per_capita_housing, electricity_access_pct_housing,
    energy_use_per_capita_housing, adult_literacy_rate, hospital_beds_per_1000_education_health,
    life_expectancy_at_birth, physicians_per_1000_education_health, secondary_enrollment_pct
) GROUP BY entity, year)
