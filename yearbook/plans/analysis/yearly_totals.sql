SELECT year, count(*) AS n_entities, sum(heads) AS total_population, sum(heads * per_head) AS total_gdp_usd,
       sum(heads * per_head) / sum(heads) AS gdp_per_capita_usd
FROM (
    SELECT year, total_population AS heads, gdp_per_capita_usd AS per_head FROM panel
    WHERE isfinite(heads) AND isfinite(per_head) AND heads > 0 AND per_head > 0
    QUALIFY row_number() OVER (PARTITION BY entity, year ORDER BY heads DESC, per_head DESC) = 1
)
GROUP BY year
