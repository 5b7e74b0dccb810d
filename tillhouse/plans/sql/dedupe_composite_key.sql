SELECT customer_id, product_id, event_id, session_id, event_ts, event_type, updated_at,
       count(*) OVER (PARTITION BY customer_id, product_id) AS interactions
FROM stored_events
WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id, product_id ORDER BY updated_at DESC, event_ts DESC, event_id DESC) = 1
