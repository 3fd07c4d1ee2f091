-- The panel with NaN as null.
SELECT entity, year, nullif(COLUMNS(* EXCLUDE (entity, year, provisional, note))::VARCHAR, 'nan')::DOUBLE AS "\0",
       provisional, note
FROM panel
