WITH marked AS (
    SELECT *, ingestion_ts > min(ingestion_ts) OVER (PARTITION BY source_file) AS reread,
           ingestion_ts = min(ingestion_ts) OVER (PARTITION BY entity, payload) AS is_new
    FROM bronze_records
)
SELECT batch_id, source_system, entity, min(ingestion_ts) AS started_ts, count(*) AS records,
       count(DISTINCT source_file) AS files, count(DISTINCT payload) AS distinct_payloads,
       count(*) FILTER (reread) AS reread_records, count(DISTINCT payload) FILTER (is_new) AS new_payloads
FROM marked
GROUP BY ALL
