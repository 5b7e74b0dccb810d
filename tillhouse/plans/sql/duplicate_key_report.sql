WITH versions AS (SELECT DISTINCT * EXCLUDE (batch_date) FROM all_typed),
spread AS (
    SELECT entity, record_key, count(*) AS distinct_versions, count(*) > count(DISTINCT [updated_at]) AS conflicting
    FROM versions GROUP BY ALL
)
SELECT entity, record_key, count(*) - 1 AS excess_rows, distinct_versions, conflicting,
       min(batch_date) AS first_batch, max(batch_date) AS last_batch
FROM all_typed JOIN spread USING (entity, record_key)
GROUP BY ALL
HAVING count(*) > 1
