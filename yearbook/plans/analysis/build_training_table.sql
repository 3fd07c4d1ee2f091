-- uses: panel_cells
WITH cells AS (
    SELECT entity, year, column_name, max(value) AS value FROM panel_cells
    WHERE isfinite(value) AND year BETWEEN 1960 AND 2025 GROUP BY ALL
), wanted AS (
    SELECT entity, year, value AS target, unnest([
        'total_population', 'youth_population_pct', 'working_age_population_pct', 'gdp_per_capita_usd',
        'urban_population_pct', 'life_expectancy'
    ]) AS column_name
    FROM cells WHERE cells.column_name = 'life_expectancy'
), filled AS (
    SELECT wanted.*, count_if(value IS NULL) OVER (PARTITION BY wanted.entity, wanted.year)::INT AS n_imputed,
           coalesce(value, quantile_cont(value, 0.5) FILTER (wanted.year < 2015) OVER feature) AS value
    FROM wanted
    ASOF LEFT JOIN cells
        ON cells.entity = wanted.entity AND cells.column_name = wanted.column_name AND cells.year < wanted.year
    WINDOW feature AS (PARTITION BY wanted.column_name)
), scaled AS (
    SELECT entity, year, if(year < 2015, 'train', 'test') AS split, target, n_imputed, 'prior_' || column_name AS name,
           if(varies, (value - mean) / deviation, 0) AS value
    FROM filled
    LEFT JOIN (
        SELECT column_name, avg(value) AS mean, stddev_samp(value) AS deviation, min(value) < max(value) AS varies
        FROM filled WHERE year < 2015 GROUP BY ALL
    ) USING (column_name)
)
SELECT * EXCLUDE (n_imputed), n_imputed
FROM scaled PIVOT (max(value) FOR name IN (
    'prior_total_population', 'prior_youth_population_pct', 'prior_working_age_population_pct',
    'prior_gdp_per_capita_usd', 'prior_urban_population_pct', 'prior_life_expectancy'
))
