-- uses: portal_links
SELECT target AS url, count(*) AS n_links, count(DISTINCT page_url) AS n_pages, count(DISTINCT site) AS n_sites,
       bool_or(page_id IN (
           SELECT page_id FROM portal_pages WHERE status < 400 AND html IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY portal_pages.url ORDER BY fetched_at DESC, page_id DESC) = 1
       )) AS still_linked
FROM portal_links WHERE is_data GROUP BY target
