WITH run_customers AS (
    SELECT 1 AS run_no, * FROM stored_customers UNION ALL BY NAME SELECT 2 AS run_no, * FROM upserted_customers),
run_products AS (
    SELECT 1 AS run_no, * FROM stored_products UNION ALL BY NAME SELECT 2 AS run_no, * FROM upserted_products),
run_orders AS (SELECT 1 AS run_no, * FROM stored_orders UNION ALL BY NAME SELECT 2 AS run_no, * FROM upserted_orders),
run_payments AS (
    SELECT 1 AS run_no, * FROM stored_transactions UNION ALL BY NAME SELECT 2 AS run_no, * FROM upserted_transactions),
run_events AS (SELECT 1 AS run_no, * FROM stored_events UNION ALL BY NAME SELECT 2 AS run_no, * FROM upserted_events),
facts AS (
    SELECT *, timezone('UTC', order_ts)::DATE AS day
    FROM run_orders LEFT JOIN run_customers USING (run_no, customer_id)
    LEFT JOIN run_products USING (run_no, product_id)),
found(run_no, table_name, partition_date) AS (
    SELECT run_no, 'customers', NULL::DATE FROM run_customers
    UNION ALL SELECT run_no, 'products', NULL FROM run_products
    UNION ALL SELECT run_no, unnest(['orders', 'fact_orders']), day FROM facts
    UNION ALL SELECT run_no, 'transactions', timezone('UTC', transaction_ts)::DATE FROM run_payments
    UNION ALL SELECT run_no, 'events', timezone('UTC', event_ts)::DATE FROM run_events
    UNION ALL SELECT run_no, 'daily_sales', day FROM facts GROUP BY run_no, day, state, category
    UNION ALL
    SELECT run_no, 'customer_lifetime_value', NULL FROM facts WHERE order_status <> 'cancelled'
    GROUP BY run_no, customer_id
    UNION ALL
    SELECT run_no, 'payment_metrics', day FROM run_payments LEFT JOIN facts USING (run_no, order_id)
    GROUP BY run_no, day, payment_method, payment_status
    UNION ALL
    SELECT run_no, 'funnel_metrics', timezone('UTC', event_ts)::DATE AS day FROM run_events
    GROUP BY run_no, day, event_type, device_type)
SELECT *, count(*) AS row_count FROM found GROUP BY ALL
