WITH orphans(relation, missing_id, ts) AS (
    SELECT 'orders.customer_id', customer_id, order_ts FROM stored_orders ANTI JOIN stored_customers USING (customer_id)
    UNION ALL
    SELECT 'orders.product_id', product_id, order_ts FROM stored_orders ANTI JOIN stored_products USING (product_id)
    UNION ALL
    SELECT 'transactions.order_id', order_id, transaction_ts
    FROM stored_transactions ANTI JOIN stored_orders USING (order_id)
    UNION ALL
    SELECT 'events.customer_id', customer_id, event_ts FROM stored_events ANTI JOIN stored_customers USING (customer_id)
    UNION ALL
    SELECT 'events.product_id', product_id, event_ts FROM stored_events ANTI JOIN stored_products USING (product_id)
)
SELECT relation, missing_id, count(*) AS row_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM orphans
WHERE missing_id IS NOT NULL
GROUP BY ALL
