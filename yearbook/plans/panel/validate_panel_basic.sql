-- uses: panel_overview, validation_findings
SELECT o.*,
       (SELECT count(*) FROM validation_findings f
        WHERE f.entity = o.entity AND rule = 'duplicate_year')::INT AS n_issues,
       (SELECT count(*) FROM validation_findings f
        WHERE f.entity = o.entity AND rule = 'mostly_missing')::INT AS n_warnings
FROM panel_overview o
