-- uses: catalogued_values
SELECT entity, dataset, count(DISTINCT year) AS n_rows, count(DISTINCT column_name) AS n_series,
       count(value) AS n_points, fetched_at
FROM (
    SELECT entity, fetched_at, unnest((SELECT list(DISTINCT dataset) FROM indicator_catalog)) AS dataset
    FROM (SELECT entity, max(fetched_at) AS fetched_at FROM payloads GROUP BY ALL)
)
LEFT JOIN (SELECT * FROM catalogued_values WHERE year BETWEEN 1960 AND 2025) USING (entity, dataset)
GROUP BY ALL
