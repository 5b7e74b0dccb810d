SELECT order_id, customer_id, product_id, order_ts, quantity, unit_price, discount_amount, order_status, updated_at,
       timezone('UTC', order_ts)::DATE AS order_date, object IS NULL AS malformed,
       nullif(trim(source_system, ' '), '') AS source_system, nullif(trim(source_file, ' '), '') AS source_file,
       ingestion_ts, nullif(trim(batch_id, ' '), '') AS batch_id
FROM parsed_orders
