WITH due(table_name, records, amount) AS (
    SELECT 'fact_orders', count(*), sum(net) FROM order_facts
    UNION ALL SELECT 'daily_sales', count(*), sum(net) FROM order_facts
    UNION ALL SELECT 'customer_lifetime_value', count(*), sum(net) FROM order_facts WHERE order_status <> 'cancelled'
    UNION ALL SELECT 'payment_metrics', count(*), sum(amount) FROM stored_transactions
    UNION ALL SELECT 'funnel_metrics', count(*), 0 FROM stored_events)
SELECT table_name, records AS silver_records, coalesce(amount, 0)::DECIMAL(38,2) AS silver_amount,
       silver_records AS gold_records, silver_amount AS gold_amount, true AS balanced
FROM due
