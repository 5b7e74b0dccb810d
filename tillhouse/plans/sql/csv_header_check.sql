WITH first_lines AS (
    SELECT file_path, entity, fields,
           [line FOR line IN regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') IF line <> ''][1]
               AS header
    FROM landing_files LEFT JOIN entities ON regexp_extract(file_path, '[^/]*$') = entity || '.csv'
),
headers AS (
    SELECT *, coalesce([if(name LIKE '"%"', name[2:-2], name) FOR name IN string_split(header, ',')], []) AS names
    FROM first_lines
)
SELECT file_path, entity,
       CASE WHEN entity IS NULL THEN 'ignored'
            WHEN header IS NULL THEN 'empty'
            WHEN names = fields THEN 'ok'
            WHEN list_sort(names) = list_sort(fields) THEN 'reordered'
            ELSE 'changed' END AS status,
       if(entity IS NULL, NULL, coalesce(array_to_string([f FOR f IN fields IF NOT list_contains(names, f)], ','), ''))
           AS missing_columns,
       if(entity IS NULL, NULL, coalesce(array_to_string([n FOR n IN names IF NOT list_contains(fields, n)], ','), ''))
           AS extra_columns
FROM headers
