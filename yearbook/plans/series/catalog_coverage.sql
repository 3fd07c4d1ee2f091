WITH listed AS (
    SELECT code, count(*) AS entries FROM indicator_catalog WHERE provider = 'wb' GROUP BY ALL
), logged AS (
    SELECT code, count(*) AS readings FROM observations GROUP BY ALL
), valued AS (
    SELECT code, count(*) AS figures, count(DISTINCT entity) AS entities, min(year) AS min_year, max(year) AS max_year
    FROM observations WHERE NOT isnan(value) GROUP BY ALL
)
SELECT code, coalesce(entries, 0) AS n_datasets, coalesce(readings, 0) AS n_rows, coalesce(figures, 0) AS n_values,
       coalesce(entities, 0) AS n_entities, min_year, max_year,
       CASE WHEN entries IS NULL THEN 'uncatalogued' WHEN figures IS NULL THEN 'no_data' ELSE 'ok' END AS state
FROM logged LEFT JOIN valued USING (code) FULL JOIN listed USING (code)
