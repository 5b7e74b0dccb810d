WITH layers AS (
    SELECT 'stored' AS layer, entity, record_key FROM all_stored
    UNION ALL
    SELECT 'raw', entity, record_key FROM all_raw
),
measured AS (
    SELECT layer, entity, count(*) AS n, count(DISTINCT [record_key]) AS keys,
           count(*) FILTER (record_key IS NULL OR record_key = '') AS keyless
    FROM layers GROUP BY ALL
)
SELECT layer, entity, coalesce(n, 0) AS row_count, coalesce(n - keys, 0) AS duplicate_rows,
       coalesce(keyless, 0) AS null_key_rows, duplicate_rows + null_key_rows = 0 AS passed
FROM (SELECT unnest(['stored', 'raw']) AS layer, entity FROM entities) LEFT JOIN measured USING (layer, entity)
