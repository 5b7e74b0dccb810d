WITH leavers AS (
    SELECT customer_id FROM parsed_customers WHERE suffix(email, '@mala.invalid') AND customer_id IS NOT NULL),
erased AS (
    SELECT DISTINCT entity, payload
    FROM (SELECT entity, payload, unnest(if(object IS NULL, string_split(payload, '"'), [customer_id])) AS customer_id
          FROM (FROM parsed_customers UNION ALL BY NAME FROM parsed_events))
    SEMI JOIN leavers USING (customer_id)),
taken AS (
    SELECT false AS afterwards, * FROM all_bronze_latest
    UNION ALL SELECT true, * FROM all_bronze_latest ANTI JOIN erased USING (entity, payload)),
silver AS (FROM taken WHERE broken = []),
facts AS (
    SELECT o.afterwards, o.order_id, o.customer_id, o.order_status, timezone('UTC', o.order_ts)::DATE AS day,
           c.state, p.category
    FROM silver o
    LEFT JOIN silver c ON c.entity = 'customers' AND c.afterwards = o.afterwards AND c.customer_id = o.customer_id
    LEFT JOIN silver p ON p.entity = 'products' AND p.afterwards = o.afterwards AND p.product_id = o.product_id
    WHERE o.entity = 'orders'),
found(afterwards, stage, table_name) AS (
    SELECT false, 'bronze', entity FROM bronze_records
    UNION ALL SELECT true, 'bronze', entity FROM bronze_records ANTI JOIN erased USING (entity, payload)
    UNION ALL SELECT afterwards, 'silver', entity FROM silver
    UNION ALL SELECT afterwards, 'quarantine', entity FROM (SELECT afterwards, entity, unnest(broken) FROM taken)
    UNION ALL SELECT afterwards, 'gold', 'fact_orders' FROM facts
    UNION ALL SELECT afterwards, 'gold', 'daily_sales' FROM facts GROUP BY afterwards, day, state, category
    UNION ALL
    SELECT afterwards, 'gold', 'customer_lifetime_value' FROM facts WHERE order_status <> 'cancelled'
    GROUP BY afterwards, customer_id
    UNION ALL
    SELECT afterwards, 'gold', 'payment_metrics' FROM silver LEFT JOIN facts USING (afterwards, order_id)
    WHERE entity = 'transactions' GROUP BY afterwards, day, payment_method, payment_status
    UNION ALL
    SELECT afterwards, 'gold', 'funnel_metrics' FROM silver WHERE entity = 'events'
    GROUP BY afterwards, timezone('UTC', event_ts)::DATE, event_type, device_type),
listed(stage, table_name) AS (
    SELECT unnest(['bronze', 'silver', 'quarantine']), entity FROM entities
    UNION ALL
    SELECT 'gold',
           unnest(['fact_orders', 'daily_sales', 'customer_lifetime_value', 'payment_metrics', 'funnel_metrics']))
SELECT stage, table_name, count(*) FILTER (NOT afterwards) AS rows_before, count(*) FILTER (afterwards) AS rows_after
FROM listed LEFT JOIN found USING (stage, table_name)
GROUP BY ALL
