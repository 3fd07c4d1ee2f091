-- The rows of forecast_next_year_gdp, without the forecast.
-- uses: yearly_growth
SELECT entity, year, value AS actual, previous_value
FROM yearly_growth JOIN indicator_catalog USING (code)
WHERE dataset = 'main' AND name = 'gdp_per_capita_usd' AND year >= 2015 AND value > 0 AND previous_value > 0
