WITH views AS (SELECT DISTINCT product_id, session_id FROM stored_events WHERE event_type = 'product_view'),
carts AS (FROM views INTERSECT SELECT product_id, session_id FROM stored_events WHERE event_type = 'add_to_cart'),
sales AS (FROM order_facts WHERE order_status <> 'cancelled')
SELECT product_id, category, view_sessions, cart_sessions, cart_sessions / nullif(view_sessions, 0) AS cart_rate,
       orders, net_revenue
FROM (
    SELECT *, (SELECT count(*) FROM views WHERE product_id = p.product_id) AS view_sessions,
           (SELECT count(*) FROM carts WHERE product_id = p.product_id) AS cart_sessions,
           (SELECT count(*) FROM sales WHERE product_id = p.product_id) AS orders,
           (SELECT coalesce(sum(net), 0) FROM sales WHERE product_id = p.product_id) AS net_revenue
    FROM stored_products p
)
