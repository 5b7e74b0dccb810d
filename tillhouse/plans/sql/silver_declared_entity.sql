WITH keyed AS (
    SELECT customer_id, device_type, event_ts, event_id, session_id, event_type, batch_date
    FROM typed_events WHERE customer_id IS NOT NULL AND device_type IS NOT NULL AND event_ts IS NOT NULL)
SELECT * EXCLUDE (batch_date) FROM keyed
WHERE batch_date < '2025-05-08'
   OR coalesce(event_ts >= (SELECT max(event_ts) FROM keyed WHERE batch_date < '2025-05-08'), true)
QUALIFY row_number() OVER (
    PARTITION BY customer_id, device_type
    ORDER BY event_ts DESC, batch_date DESC, event_id DESC, session_id DESC, event_type DESC) = 1
