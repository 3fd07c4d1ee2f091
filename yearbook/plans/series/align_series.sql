-- uses: main_cells
SELECT * FROM main_cells
PIVOT (max(value) FOR column_name IN (
    population_total, population_female_pct, life_expectancy, fertility_rate, urban_population_pct, age_0_14_pct,
    age_15_64_pct, age_65_plus_pct, gdp_per_capita_usd, poverty_national, unemployment_rate, literacy_rate,
    secondary_enrollment, physicians_per_1000, electricity_access_pct, energy_use_per_capita,
    co2_emissions_per_capita, net_migration, hospital_beds_per_1000, female_headed_households_pct
) GROUP BY entity, year)
