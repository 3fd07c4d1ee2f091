-- uses: clean_panel
SELECT * FROM clean_panel QUALIFY year = max(year) OVER (PARTITION BY entity)
