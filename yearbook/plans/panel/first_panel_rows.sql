-- uses: clean_panel
SELECT (row_number() OVER ())::INT AS row_no, * FROM (SELECT * FROM clean_panel ORDER BY ALL NULLS FIRST LIMIT 1000)
