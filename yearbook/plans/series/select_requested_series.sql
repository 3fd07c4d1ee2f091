SELECT entity, year, code, value, fetched_at FROM observations o
WHERE NOT isnan(value) AND EXISTS (
    SELECT 1 FROM series_requests r
    WHERE r.provider = 'wb' AND r.entity = o.entity AND r.code = o.code
      AND o.year BETWEEN r.start_year AND coalesce(r.end_year, 2025)
)
