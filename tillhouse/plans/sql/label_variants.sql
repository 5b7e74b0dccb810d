WITH labels(entity, field_name, value) AS (
    SELECT 'customers', 'city', city FROM stored_customers
    UNION ALL SELECT 'customers', 'state', state FROM stored_customers
    UNION ALL SELECT 'products', 'category', category FROM stored_products
    UNION ALL SELECT 'orders', 'order_status', order_status FROM stored_orders
    UNION ALL SELECT 'transactions', 'payment_method', payment_method FROM stored_transactions
    UNION ALL SELECT 'transactions', 'payment_status', payment_status FROM stored_transactions
    UNION ALL SELECT 'events', 'event_type', event_type FROM stored_events
    UNION ALL SELECT 'events', 'device_type', device_type FROM stored_events)
SELECT *, first_value(value) OVER alike AS usual_value, first_value(row_count) OVER alike AS usual_row_count
FROM (SELECT *, count(*) AS row_count FROM labels WHERE value IS NOT NULL GROUP BY ALL)
WINDOW alike AS (PARTITION BY entity, field_name, lower(regexp_replace(value, '[ \t\r\n\x{a0}]', '', 'g'))
                 ORDER BY row_count DESC, value)
QUALIFY value <> usual_value
