SELECT entity, year, nullif(COLUMNS(* EXCLUDE (entity, year, in_main, in_housing))::VARCHAR, 'nan')::DOUBLE AS "\0",
       CASE WHEN in_main AND in_housing THEN 'both' WHEN in_main THEN 'main' ELSE 'housing' END AS origin
FROM (SELECT *, true AS in_main FROM source_main WHERE year IS NOT NULL)
FULL JOIN (
    SELECT * RENAME (co2_emissions_per_capita AS co2_emissions_per_capita_housing,
                     electricity_access_pct AS electricity_access_pct_housing,
                     energy_use_per_capita AS energy_use_per_capita_housing), true AS in_housing
    FROM source_housing WHERE year IS NOT NULL
) USING (entity, year)
