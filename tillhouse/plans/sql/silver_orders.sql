SELECT order_id, customer_id, product_id, order_ts, quantity, unit_price, discount_amount, order_status, updated_at,
       ingestion_ts, timezone('UTC', order_ts)::DATE AS order_date
FROM bronze_latest_orders
WHERE broken = []
