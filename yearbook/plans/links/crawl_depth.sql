-- uses: portal_links
WITH RECURSIVE known AS (
    SELECT DISTINCT site, url FROM portal_pages WHERE status < 400 AND html IS NOT NULL
), reached(site, url, depth) USING KEY (site, url) AS (
    SELECT site, url, 0 FROM known WHERE url = site || '/'
    UNION ALL
    SELECT DISTINCT l.site, l.target, r.depth + 1
    FROM reached r JOIN portal_links l ON l.site = r.site AND l.page_url = r.url
    WHERE NOT EXISTS (SELECT 1 FROM recurring.reached seen WHERE seen.site = l.site AND seen.url = l.target)
)
SELECT site, url, depth FROM known LEFT JOIN reached USING (site, url)
