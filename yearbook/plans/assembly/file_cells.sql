-- The text of each cell of the raw files. Row 0 is the header.
WITH lines AS (
    SELECT file_path, entity, dataset, unnest(kept) AS line, generate_subscripts(kept, 1) - 1 AS row_no
    FROM (SELECT *, list_filter(regexp_split_to_array(content, '\r?\n'), lambda l: trim(l) <> '') AS kept
        FROM source_files)
), cells AS (
    SELECT file_path, entity, dataset, row_no, unnest(parts) AS cell, generate_subscripts(parts, 1) AS ordinal
    FROM (SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS parts FROM lines)
)
SELECT file_path, entity, dataset, row_no::INT AS row_no, ordinal::INT AS ordinal,
       if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell) AS text,
       CASE WHEN regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(try_cast(text AS DOUBLE)) THEN text::DOUBLE END AS value
FROM cells
