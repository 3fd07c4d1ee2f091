-- uses: page_anchors
SELECT page_id, pos, text,
       if(starts_with(href, 'http'), href, coalesce(regexp_extract(url, '^.*?://[^/?#]*'), '') || href) AS url
FROM page_anchors JOIN pages USING (page_id)
WHERE origin = 'crawl' AND regexp_matches(lower(href) || ' ' || lower(text), 'the|tion')
