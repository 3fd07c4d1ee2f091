SELECT DISTINCT rule, entity, code, year, value, severity
FROM observations JOIN indicator_catalog USING (code) JOIN range_rules ON column_name = name
WHERE provider = 'wb' AND NOT isnan(value) AND (value < lo OR value > hi)
