WITH newest AS (
    SELECT * FROM all_batch_latest
    QUALIFY record_key IS NULL OR row_number() OVER (
        PARTITION BY entity, record_key, batch_date < '2025-05-08' ORDER BY updated_at DESC, batch_date DESC) = 1
),
hits AS (SELECT entity, record_key, unnest(broken) AS rejection_reason, 1 AS hit FROM newest)
SELECT entity, rejection_reason, count(hit) AS quarantined_rows, count(DISTINCT record_key) AS distinct_keys,
       (SELECT count(*) FROM hits) AS total_quarantined
FROM rule_names LEFT JOIN hits USING (entity, rejection_reason)
GROUP BY entity, rejection_reason
