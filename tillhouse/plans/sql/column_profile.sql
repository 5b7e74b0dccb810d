WITH texts AS (
    UNPIVOT (SELECT * EXCLUDE (record_key, batch_date) FROM all_raw)
    ON * EXCLUDE (entity) INTO NAME field_name VALUE text
),
typed_values AS (
    UNPIVOT (SELECT COLUMNS(* EXCLUDE (record_key, batch_date, broken))::VARCHAR FROM all_typed)
    ON * EXCLUDE (entity) INTO NAME field_name VALUE value
),
sent AS (
    SELECT entity, field_name, count(*) FILTER (trim(text, ' ') <> '') AS filled, max(length(text)) AS longest,
           count(*) FILTER (trim(text, ' ') <> '' AND (text LIKE ' %' OR text LIKE '% ')) AS padded
    FROM texts GROUP BY ALL
),
understood AS (
    SELECT entity, field_name, count(*) AS readable, count(DISTINCT value) AS different FROM typed_values GROUP BY ALL
),
profiled AS (
    SELECT entity, unnest(fields) AS field_name, (SELECT count(*) FROM all_raw WHERE entity = e.entity) AS row_count
    FROM entities e
)
SELECT entity, field_name, row_count, row_count - coalesce(filled, 0) AS blank_rows,
       coalesce(filled, 0) - coalesce(readable, 0) AS unreadable_rows, coalesce(padded, 0) AS padded_rows,
       coalesce(different, 0) AS distinct_values, longest::INTEGER AS max_length
FROM profiled LEFT JOIN sent USING (entity, field_name) LEFT JOIN understood USING (entity, field_name)
