SELECT product_id, sku, product_name, category, unit_price, is_active, updated_at,
       ingestion_ts
FROM bronze_latest_products
WHERE broken = []
