-- uses: usable_items
SELECT response_id, year, provider, entity, code, fetched_at, avg(value) AS value FROM usable_items GROUP BY ALL
