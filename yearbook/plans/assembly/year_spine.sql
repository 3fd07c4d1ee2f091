WITH dated AS (SELECT * FROM source_population WHERE year IS NOT NULL)
SELECT entity, year, nullif(COLUMNS(* EXCLUDE (entity, year))::VARCHAR, 'nan')::DOUBLE AS "\0", false AS is_added
FROM dated
UNION ALL BY NAME
SELECT *, true AS is_added
FROM (SELECT entity, unnest(generate_series(1960, 2024))::INT AS year FROM dated EXCEPT SELECT entity, year FROM dated)
