-- The links on reachable portal pages, made absolute and marked if they look like data.
-- uses: extract_links
SELECT page_id, site, url AS page_url, fetched_at, pos, text,
       if(starts_with(href, 'http'), href, site || href) AS target,
       regexp_matches(lower(href) || ' ' || lower(text),
                      'excel|download|pdf|statist|household|population|census|survey|data|table') AS is_data
FROM extract_links JOIN portal_pages USING (page_id)
WHERE status < 400
