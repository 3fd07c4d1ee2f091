-- uses: portal_links
SELECT site, target AS url, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM portal_links WHERE is_data GROUP BY ALL
