WITH records AS (
    SELECT 'customers' AS entity, batch_date, to_json(r) AS record FROM raw_customers r
    UNION ALL
    SELECT 'products' AS entity, batch_date, to_json(r) AS record FROM raw_products r
    UNION ALL
    SELECT 'orders' AS entity, batch_date, to_json(r) AS record FROM raw_orders r
    UNION ALL
    SELECT 'transactions' AS entity, batch_date, to_json(r) AS record FROM raw_transactions r
    UNION ALL
    SELECT 'events' AS entity, batch_date, to_json(r) AS record FROM raw_events r
)
SELECT entity, batch_date, 'synthetic_ecommerce' AS source_system,
       '{' || coalesce(array_to_string([
           to_json(field) || ':' || json_extract(record, field)
           FOR field IN fields IF json_extract_string(record, field) <> ''
       ], ','), '') || '}' AS payload
FROM records JOIN entities USING (entity)
