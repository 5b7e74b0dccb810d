WITH records AS (
    SELECT entity, batch_date, nullif(COLUMNS(* EXCLUDE (entity, batch_date)), ''), count(*) AS copies
    FROM all_raw GROUP BY ALL
)
SELECT entity, batch_date, sum(copies)::BIGINT AS records, count(*) AS distinct_payloads, 1::BIGINT AS ingest_runs
FROM records
GROUP BY entity, batch_date
