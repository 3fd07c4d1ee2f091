-- uses: usable_items
SELECT response_id, entity, code, year, value FROM usable_items WHERE provider = 'imf'
