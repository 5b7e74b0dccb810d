SELECT customer_id, email, full_name, city, state, created_at, updated_at,
       ingestion_ts
FROM bronze_latest_customers
WHERE broken = []
