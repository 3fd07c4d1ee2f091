-- uses: clean_panel
WITH main_rows AS (
    SELECT entity, year, nullif(COLUMNS(* EXCLUDE (entity, year))::VARCHAR, 'nan')::DOUBLE AS "\0" FROM source_main
), population AS (
    SELECT entity, year, nullif(COLUMNS(* EXCLUDE (entity, year))::VARCHAR, 'nan')::DOUBLE AS "\0"
    FROM source_population
), housing AS (
    SELECT entity, year, nullif(COLUMNS(* EXCLUDE (entity, year))::VARCHAR, 'nan')::DOUBLE AS "\0" FROM source_housing
), counted AS (
    SELECT 'source_main' AS table_name, entity, year, count(*) AS n_rows, count(DISTINCT t) AS n_versions
    FROM main_rows t GROUP BY ALL
    UNION ALL SELECT 'source_population', entity, year, count(*), count(DISTINCT t) FROM population t GROUP BY ALL
    UNION ALL SELECT 'source_housing', entity, year, count(*), count(DISTINCT t) FROM housing t GROUP BY ALL
    UNION ALL SELECT 'panel', entity, year, count(*), count(DISTINCT t) FROM clean_panel t GROUP BY ALL
)
SELECT * FROM counted WHERE year IS NOT NULL AND n_rows > 1
