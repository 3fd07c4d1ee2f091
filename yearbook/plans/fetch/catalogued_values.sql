-- Current values under each dataset and name that the catalog gives them.
-- uses: current_series_values
SELECT dataset, entity, year, name AS column_name, value
FROM current_series_values JOIN indicator_catalog USING (provider, code)
