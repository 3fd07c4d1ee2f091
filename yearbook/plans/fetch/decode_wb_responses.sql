-- uses: usable_items
SELECT response_id, pos, entity, code, year, value FROM usable_items WHERE provider = 'wb'
