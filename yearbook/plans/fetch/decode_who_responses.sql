-- uses: usable_items
SELECT response_id, year, entity, code, count(*) AS n_items, avg(value) AS value
FROM usable_items WHERE provider = 'who' GROUP BY ALL
