-- uses: current_series_values
SELECT entity, dataset, name AS column_name, count(year) AS n_points,
       CASE WHEN count(year) > 0 THEN 'ok' WHEN bool_or(fetched) THEN 'no_data' ELSE 'never_fetched' END AS state
FROM (SELECT provider, entity, code, bool_or(status < 400) AS fetched FROM payloads GROUP BY ALL)
JOIN indicator_catalog USING (provider, code)
LEFT JOIN (SELECT * FROM current_series_values WHERE year BETWEEN 1960 AND 2025) USING (provider, entity, code)
GROUP BY entity, dataset, name
