WITH facts AS (
    SELECT *, timezone('UTC', order_ts)::DATE AS day
    FROM stored_orders LEFT JOIN stored_customers USING (customer_id) LEFT JOIN stored_products USING (product_id)
),
gold(table_name, day) AS (
    SELECT 'fact_orders', day FROM facts
    UNION ALL
    SELECT 'daily_sales', day FROM facts GROUP BY day, state, category
    UNION ALL
    SELECT 'customer_lifetime_value', NULL FROM facts WHERE order_status <> 'cancelled' GROUP BY customer_id
    UNION ALL
    SELECT 'payment_metrics', day FROM stored_transactions LEFT JOIN facts USING (order_id)
    GROUP BY day, payment_method, payment_status
    UNION ALL
    SELECT 'funnel_metrics', timezone('UTC', event_ts)::DATE AS day FROM stored_events
    GROUP BY day, event_type, device_type
),
gold_tables(table_name) AS (
    VALUES ('fact_orders'), ('daily_sales'), ('customer_lifetime_value'), ('payment_metrics'), ('funnel_metrics')
)
SELECT t.table_name, count(g.table_name) AS row_count,
       count(DISTINCT [day]) FILTER (g.table_name <> 'customer_lifetime_value') AS partition_count
FROM gold_tables t LEFT JOIN gold g ON g.table_name = t.table_name
GROUP BY ALL
