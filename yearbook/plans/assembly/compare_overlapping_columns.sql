WITH cells AS (
    SELECT entity, year, column_name, value, true AS is_main
    FROM source_main UNPIVOT (value FOR column_name IN (
        population_total, electricity_access_pct, co2_emissions_per_capita, energy_use_per_capita))
    UNION ALL
    SELECT entity, year, 'population_total', total_population, false FROM source_population
    UNION ALL
    SELECT entity, year, column_name, value, false
    FROM source_housing UNPIVOT (value FOR column_name IN (
        electricity_access_pct, co2_emissions_per_capita, energy_use_per_capita))
)
SELECT *, if(main_value IS NULL, 'only_side', 'differs') AS kind
FROM (
    SELECT entity, year, column_name, max(value) FILTER (is_main) AS main_value,
           max(value) FILTER (NOT is_main) AS side_value
    FROM cells WHERE year IS NOT NULL AND isfinite(value) GROUP BY ALL
)
WHERE side_value IS NOT NULL AND side_value IS DISTINCT FROM main_value
