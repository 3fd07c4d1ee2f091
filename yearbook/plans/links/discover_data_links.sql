-- uses: portal_links
SELECT page_id, pos, text, target AS url FROM portal_links WHERE is_data
