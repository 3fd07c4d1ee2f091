-- The links of both page tables. Patterns stand in for an HTML tokenizer: they take links that are
-- closed, or left open inside a list item, and know the commonest escapes.
WITH documents AS (
    SELECT 'portal' AS origin, page_id, html FROM portal_pages UNION ALL SELECT 'crawl', page_id, html FROM pages
), tags AS (
    SELECT origin, page_id, unnest(found) AS element, generate_subscripts(found, 1) AS place
    FROM (
        SELECT *, regexp_extract_all(
            regexp_replace(html, '(?is)<!--.*?-->|<script\b.*?</script>', '<hidden>', 'g'),
            '(?is)<a\s(?:"[^"]*"|''[^'']*''|[^>])*>.*?</(?:a|li)>') AS found
        FROM documents
    )
), parts AS (
    SELECT origin, page_id, place,
           regexp_extract(element, '(?is)^<a(?:"[^"]*"|''[^'']*''|[^>])*?\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s>]+)',
               1) AS target,
           regexp_split_to_array(element, '<(?:"[^"]*"|''[^'']*''|[^>])*>') AS nodes
    FROM tags
), decoded AS (
    SELECT origin, page_id, place,
           list_transform([if(target[1] IN ('"', ''''), target[2:-2], target)] || nodes, lambda piece:
               piece.replace('&nbsp;', chr(160)).replace('&#233;', 'é').replace('&lt;', '<').replace('&gt;', '>')
                    .replace('&quot;', '"').replace('&#x27;', '''').replace('&amp;', '&')) AS pieces
    FROM parts WHERE target <> ''
)
SELECT origin, page_id, (row_number() OVER (PARTITION BY origin, page_id ORDER BY place) - 1)::INT AS pos,
       pieces[1] AS href,
       array_to_string(list_transform(pieces[2:], lambda node: regexp_replace(node, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')),
           '') AS text
FROM decoded
