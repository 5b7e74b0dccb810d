SELECT order_id, count(event_id) OVER (PARTITION BY order_id) AS views, event_id AS view_event_id,
       event_ts AS view_ts, session_id, device_type
FROM stored_orders o
LEFT JOIN (FROM stored_events WHERE event_type = 'product_view') e
       ON e.customer_id = o.customer_id AND e.product_id = o.product_id
      AND event_ts BETWEEN order_ts - INTERVAL 168 HOUR AND order_ts
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_ts DESC, event_id DESC) = 1
