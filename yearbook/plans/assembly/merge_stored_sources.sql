-- uses: build_panel
SELECT * FROM build_panel
