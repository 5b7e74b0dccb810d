SELECT event_id, customer_id, session_id, event_ts, event_type, product_id, device_type, updated_at,
       ingestion_ts, timezone('UTC', event_ts)::DATE AS event_date
FROM bronze_latest_events
WHERE broken = []
