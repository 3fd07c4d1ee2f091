-- uses: catalogued_values
SELECT dataset, entity, year, column_name, value
FROM (
    SELECT DISTINCT dataset, entity, year FROM catalogued_values
    WHERE dataset IN ('population', 'expenditure', 'housing', 'education_health') AND year BETWEEN 1960 AND 2024
)
JOIN (SELECT dataset, name AS column_name FROM indicator_catalog) USING (dataset)
LEFT JOIN catalogued_values USING (dataset, entity, year, column_name)
