-- uses: catalogued_values, clean_panel
WITH wide AS (
    SELECT entity, year,
           max(value) FILTER (column_name = 'population_total') AS total_population,
           max(value) FILTER (column_name = 'age_0_14_pct') AS youth_population_pct,
           max(value) FILTER (column_name = 'age_15_64_pct') AS working_age_population_pct,
           max(value) FILTER (column_name = 'age_65_plus_pct') AS elderly_population_pct,
           max(value) FILTER (column_name = 'urban_population_pct') AS urban_population_pct,
           max(value) FILTER (column_name = 'life_expectancy') AS life_expectancy,
           max(value) FILTER (column_name = 'fertility_rate') AS fertility_rate,
           max(value) FILTER (column_name = 'gdp_per_capita_usd') AS gdp_per_capita_usd,
           max(value) FILTER (column_name = 'unemployment_rate') AS unemployment_rate,
           max(value) FILTER (column_name = 'literacy_rate') AS literacy_rate,
           max(value) FILTER (column_name = 'poverty_national') AS poverty_national,
           max(value) FILTER (column_name = 'net_migration') AS net_migration
    FROM catalogued_values
    WHERE dataset = 'main' AND year BETWEEN 1960 AND 2026
      AND entity IN (SELECT entity FROM series_requests WHERE requested_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00')
    GROUP BY entity, year
), fresh AS (
    SELECT * FROM wide
    ANTI JOIN (SELECT entity, year FROM wide WHERE COLUMNS(* EXCLUDE (entity, year)) IS NULL) USING (entity, year)
)
SELECT *, false AS refreshed FROM clean_panel WHERE entity NOT IN (SELECT entity FROM fresh)
UNION ALL
SELECT *, NULL, NULL, true FROM fresh
