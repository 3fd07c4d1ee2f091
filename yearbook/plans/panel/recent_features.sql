-- uses: clean_panel
SELECT entity, year, total_population, youth_population_pct, working_age_population_pct, gdp_per_capita_usd,
       urban_population_pct, life_expectancy
FROM clean_panel WHERE year >= 2015
