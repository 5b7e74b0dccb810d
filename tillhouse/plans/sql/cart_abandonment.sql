WITH carts AS (
    SELECT session_id, product_id, customer_id, count(*) OVER (PARTITION BY session_id, product_id) AS adds,
           event_ts AS last_added_ts
    FROM stored_events
    WHERE event_type = 'add_to_cart' AND product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id, product_id ORDER BY event_ts DESC, event_id DESC) = 1
)
SELECT c.*, unit_price AS list_price,
       EXISTS (FROM stored_orders o WHERE o.customer_id = c.customer_id AND o.product_id = c.product_id
               AND order_ts BETWEEN last_added_ts AND last_added_ts + INTERVAL 72 HOUR) AS ordered_later
FROM carts c LEFT JOIN stored_products USING (product_id)
WHERE NOT EXISTS (
    FROM stored_events e WHERE e.session_id = c.session_id AND event_type = 'purchase' AND event_ts >= last_added_ts)
