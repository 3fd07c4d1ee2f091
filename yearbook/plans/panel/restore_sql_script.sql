WITH finite AS (
    SELECT entity, year, provisional, note,
           if(isfinite(COLUMNS(* EXCLUDE (entity, year, provisional, note))),
              COLUMNS(* EXCLUDE (entity, year, provisional, note)), NULL) AS "\0"
    FROM (SELECT *, total_population * gdp_per_capita_usd AS total_gdp_usd FROM panel)
)
SELECT 'indicator_archive' AS table_name, * EXCLUDE (provisional, note, total_gdp_usd), provisional, note, total_gdp_usd
FROM finite
