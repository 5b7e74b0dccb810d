SELECT DISTINCT entity, record_key, unnest(broken) AS rejection_reason, payload, source_file, batch_id
FROM all_bronze_latest
