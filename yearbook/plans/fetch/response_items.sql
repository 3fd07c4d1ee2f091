-- Every item of every response. Year and value are null where they are not usable.
-- uses: parsed_responses
WITH texts AS (
    SELECT response_id, pos,
           json_extract_string(item, if(provider = 'wb', '$.date', '$.TimeDim')) AS year_text,
           json_extract_string(item, if(provider = 'wb', '$.value', '$.NumericValue')) AS value_text
    FROM (
        SELECT response_id, provider, unnest(list_transform(
            if(provider = 'wb', json_extract(doc, '$[1][*]'), json_extract(doc, '$.value[*]')),
            lambda item, place: {'item': item, 'pos': place - 1}), recursive := true)
        FROM parsed_responses WHERE provider IN ('wb', 'who')
    )
    UNION ALL
    SELECT response_id, NULL, unnest(json_keys(doc, '$.values')), unnest(json_extract_string(doc, '$.values.*'))
    FROM parsed_responses WHERE provider = 'imf'
)
SELECT response_id, request_id, provider, entity, code, fetched_at, pos::INT AS pos, value_text,
       CASE WHEN regexp_full_match(year_text, '[0-9]{1,4}') THEN year_text::INT END AS year,
       CASE WHEN regexp_full_match(value_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(try_cast(value_text AS DOUBLE)) THEN value_text::DOUBLE END AS value
FROM texts
JOIN (SELECT DISTINCT response_id, request_id, provider, entity, code, fetched_at FROM payloads) USING (response_id)
