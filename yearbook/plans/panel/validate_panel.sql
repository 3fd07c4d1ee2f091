-- uses: panel_overview, validation_findings
SELECT o.*,
       (SELECT count(*) FROM validation_findings f
        WHERE f.entity = o.entity AND severity = 'issue')::INT AS n_issues,
       (SELECT count(*) FROM validation_findings f
        WHERE f.entity = o.entity AND severity = 'warning')::INT AS n_warnings,
       (SELECT count(*) FROM panel p WHERE p.entity = o.entity AND p.year = o.max_year) AS n_preview_rows
FROM panel_overview o
