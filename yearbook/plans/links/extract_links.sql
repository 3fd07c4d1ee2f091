-- uses: page_anchors
SELECT page_id, pos, href, text FROM page_anchors WHERE origin = 'portal'
