SELECT transaction_id, order_id, transaction_ts, payment_method, payment_status, amount, currency, updated_at,
       ingestion_ts, timezone('UTC', transaction_ts)::DATE AS transaction_date
FROM bronze_latest_transactions
WHERE broken = []
