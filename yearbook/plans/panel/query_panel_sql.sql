-- uses: clean_panel
SELECT row_number() OVER (ORDER BY entity, year, total_population NULLS FIRST, gdp_per_capita_usd NULLS FIRST) AS id,
       entity, year, total_population, gdp_per_capita_usd
FROM clean_panel QUALIFY year >= 2020
