WITH batches AS (SELECT entity, batch_date, count(*) AS n FROM all_raw GROUP BY ALL),
days AS (
    SELECT entity,
           unnest(generate_series(min(batch_date), (SELECT max(batch_date) FROM batches), INTERVAL 1 DAY))::DATE AS day
    FROM batches GROUP BY entity
),
compared AS (
    SELECT d.entity, day AS batch_date, coalesce(max(n) FILTER (b.batch_date = day), 0) AS records,
           median(n) FILTER (b.batch_date BETWEEN day - 7 AND day - 1) AS usual_records
    FROM days d JOIN batches b USING (entity)
    GROUP BY d.entity, day
)
SELECT *, CASE WHEN records = 0 THEN 'missing' WHEN usual_records IS NULL THEN 'unknown'
               WHEN records < usual_records / 2 THEN 'low' WHEN records > usual_records * 2 THEN 'high'
               ELSE 'normal' END AS status
FROM compared
