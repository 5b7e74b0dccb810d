WITH openings AS (
    SELECT * FROM stored_events QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY event_ts, event_id) = 1
),
views AS (SELECT session_id, min(event_ts) AS ts FROM stored_events WHERE event_type = 'product_view' GROUP BY ALL),
carts AS (
    SELECT session_id, min(event_ts) AS ts FROM stored_events JOIN views p USING (session_id)
    WHERE event_type = 'add_to_cart' AND event_ts >= p.ts GROUP BY ALL
),
checkouts AS (
    SELECT session_id, min(event_ts) AS ts FROM stored_events JOIN carts p USING (session_id)
    WHERE event_type = 'checkout_started' AND event_ts >= p.ts GROUP BY ALL
),
purchases AS (
    SELECT session_id, min(event_ts) AS ts FROM stored_events JOIN checkouts p USING (session_id)
    WHERE event_type = 'purchase' AND event_ts >= p.ts GROUP BY ALL
)
SELECT timezone('UTC', event_ts)::DATE AS session_date, device_type, count(*) AS sessions, count(views.ts) AS viewed,
       count(carts.ts) AS carted, count(checkouts.ts) AS checked_out, count(purchases.ts) AS purchased,
       purchased / sessions AS conversion
FROM openings
LEFT JOIN views USING (session_id)
LEFT JOIN carts USING (session_id)
LEFT JOIN checkouts USING (session_id)
LEFT JOIN purchases USING (session_id)
GROUP BY session_date, device_type
