WITH files AS (
    SELECT entity, file_path,
           regexp_extract_all(regexp_replace(content, '^\x{FEFF}', '') || chr(10), '("[^"]*"|[^",\n])*[,\n]') AS tokens
    FROM landing_files JOIN entities ON regexp_extract(file_path, '[^/]*$') = entity || '.csv'
),
tokens AS (SELECT entity, file_path, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS n FROM files),
lines AS (
    SELECT *, regexp_replace(token, '(,|\r?\n)$', '') AS written,
           count(*) FILTER (token LIKE '%' || chr(10))
               OVER (PARTITION BY file_path ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line
    FROM tokens
),
records AS (
    SELECT entity, file_path, line,
           list(if(written LIKE '"%', replace(written[2:-2], '""', '"'), written) ORDER BY n) AS texts
    FROM lines GROUP BY ALL HAVING list(written) <> ['']
),
named AS (
    SELECT *, first(texts) OVER file AS names FROM records
    WINDOW file AS (PARTITION BY file_path ORDER BY line) QUALIFY row_number() OVER file > 1
)
SELECT entity, file_path AS source_file,
       '{' || coalesce(array_to_string([
           to_json(name) || ':' || to_json(texts[list_position(names, name)])
           FOR name IN list_sort(names) IF texts[list_position(names, name)] <> ''
       ], ','), '') || '}' AS payload
FROM named
