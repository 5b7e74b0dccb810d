SELECT DISTINCT event_id, customer_id, session_id, event_ts, event_type, product_id, device_type, updated_at
FROM valid_events
