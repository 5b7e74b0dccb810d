WITH sales AS (FROM order_facts WHERE order_status <> 'cancelled'),
payments AS (SELECT customer_id, payment_status, amount FROM stored_transactions JOIN stored_orders USING (order_id))
SELECT customer_id, state,
       (SELECT count(*) FROM sales WHERE customer_id = c.customer_id) AS orders,
       (SELECT coalesce(sum(net), 0)::DECIMAL(35,2) FROM sales WHERE customer_id = c.customer_id) AS lifetime_value,
       (SELECT category FROM sales WHERE customer_id = c.customer_id AND category IS NOT NULL
        GROUP BY category ORDER BY count(*) DESC, category LIMIT 1) AS top_category,
       (SELECT coalesce(sum(amount), 0) FROM payments WHERE customer_id = c.customer_id AND payment_status = 'captured')
           AS captured_amount,
       (SELECT count(*) FROM payments WHERE customer_id = c.customer_id AND payment_status = 'failed')
           AS failed_payments,
       (SELECT count(DISTINCT session_id) FROM stored_events WHERE customer_id = c.customer_id) AS sessions,
       (SELECT max(event_ts) FROM stored_events WHERE customer_id = c.customer_id) AS last_event_ts,
       (SELECT device_type FROM stored_events WHERE customer_id = c.customer_id AND device_type IS NOT NULL
        GROUP BY device_type ORDER BY count(*) DESC, device_type LIMIT 1) AS main_device
FROM stored_customers c
