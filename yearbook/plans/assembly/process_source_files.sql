-- uses: file_columns, file_years, read_source_files
WITH ranked AS (
    SELECT *, list_position(['wb_main', 'wb_extended', 'who'], dataset) AS source_no FROM file_columns
), names AS (
    SELECT entity, dataset, column_name,
           CASE WHEN source_no > min(source_no) OVER (PARTITION BY entity, column_name)
                    THEN column_name || if(dataset = 'who', '_who', '_ext')
                WHEN column_name = 'age_0_14_pct' THEN 'youth_population_pct'
                WHEN column_name = 'age_15_64_pct' THEN 'working_age_population_pct'
                WHEN column_name = 'age_65_plus_pct' THEN 'elderly_population_pct'
                ELSE column_name END AS published
    FROM ranked
), repeats AS (
    -- A row is combined with every row that the entity's other files have for its year.
    SELECT entity, dataset, year, (product(count(*)) OVER (PARTITION BY entity, year) / count(*))::BIGINT AS n_combined
    FROM file_years GROUP BY entity, dataset, year
)
SELECT entity, year, published AS column_name, unnest(repeat([value], n_combined)) AS value
FROM (SELECT DISTINCT * FROM read_source_files)
LEFT JOIN repeats USING (entity, dataset, year)
LEFT JOIN names USING (entity, dataset, column_name)
