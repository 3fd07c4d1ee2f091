SELECT entity, year,
       'INSERT INTO "panel" ('
       || (SELECT string_agg('"' || column_name || '"', ', ') FROM (DESCRIBE panel)) || ') VALUES ('
       || concat_ws(', ',
           '''' || replace(entity, '''', '''''') || '''',
           year,
           array_to_string(list_transform(
               figures, lambda x: if(isfinite(x), x::VARCHAR::DECIMAL(38, 4)::VARCHAR, 'NULL')), ', '),
           coalesce(upper(provisional::VARCHAR), 'NULL'),
           coalesce('''' || replace(note, '''', '''''') || '''', 'NULL'))
       || ');' AS statement
FROM (
    SELECT entity, year, provisional, note, [*COLUMNS(* EXCLUDE (entity, year, provisional, note))] AS figures
    FROM panel
)
