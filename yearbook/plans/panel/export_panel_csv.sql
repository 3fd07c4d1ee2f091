-- uses: clean_panel
SELECT * REPLACE (nullif(entity, '') AS entity, nullif(note, '') AS note) FROM clean_panel
