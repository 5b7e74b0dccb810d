WITH facts AS (
    SELECT *, timezone('UTC', order_ts)::DATE AS day
    FROM accepted_orders LEFT JOIN accepted_customers USING (customer_id) LEFT JOIN accepted_products USING (product_id)
),
gold(table_name, day) AS (
    SELECT 'fact_orders', day FROM facts
    UNION ALL
    SELECT 'daily_sales', day FROM facts GROUP BY day, state, category
    UNION ALL
    SELECT 'customer_lifetime_value', NULL FROM facts WHERE order_status <> 'cancelled' GROUP BY customer_id
    UNION ALL
    SELECT 'payment_metrics', day FROM accepted_transactions LEFT JOIN facts USING (order_id)
    GROUP BY day, payment_method, payment_status
    UNION ALL
    SELECT 'funnel_metrics', timezone('UTC', event_ts)::DATE AS day FROM accepted_events
    GROUP BY day, event_type, device_type
),
gold_tables(table_name) AS (
    VALUES ('fact_orders'), ('daily_sales'), ('customer_lifetime_value'), ('payment_metrics'), ('funnel_metrics')
)
SELECT 'gold' AS stage, table_name, (SELECT count(*) FROM gold WHERE table_name = t.table_name) AS row_count
FROM gold_tables t
UNION ALL
SELECT 'bronze', entity, (SELECT count(*) FROM all_raw WHERE entity = e.entity) FROM entities e
UNION ALL
SELECT 'silver', entity, (SELECT count(*) FROM all_latest WHERE entity = e.entity AND broken = []) FROM entities e
UNION ALL
SELECT 'quarantine', entity, (SELECT coalesce(sum(len(broken)), 0)::BIGINT FROM all_latest WHERE entity = e.entity)
FROM entities e
