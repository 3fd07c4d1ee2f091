WITH main_rows AS (
    SELECT * RENAME (population_total AS total_population, population_female_pct AS female_population_pct,
                     age_0_14_pct AS youth_population_pct, age_15_64_pct AS working_age_population_pct,
                     age_65_plus_pct AS elderly_population_pct)
    FROM source_main WHERE year IS NOT NULL
), population AS (
    SELECT * EXCLUDE (total_population) FROM source_population WHERE year IS NOT NULL
), housing AS (
    SELECT * RENAME (co2_emissions_per_capita AS co2_emissions_per_capita_housing,
                     electricity_access_pct AS electricity_access_pct_housing,
                     energy_use_per_capita AS energy_use_per_capita_housing)
    FROM source_housing WHERE year IS NOT NULL
), spine AS (
    SELECT entity, unnest(generate_series(1960, 2024))::INT AS year
    FROM ((SELECT entity FROM population UNION SELECT entity FROM housing) EXCEPT SELECT entity FROM main_rows)
), combined AS (
    SELECT entity, year, nullif(COLUMNS(* EXCLUDE (entity, year))::VARCHAR, 'nan')::DOUBLE AS "\0"
    FROM (SELECT * FROM main_rows UNION ALL BY NAME SELECT * FROM spine)
    FULL JOIN population USING (entity, year)
    FULL JOIN housing USING (entity, year)
)
SELECT *, total_population * gdp_per_capita_usd AS total_gdp_usd FROM combined
