WITH known AS (
    SELECT transaction_id, order_id, transaction_ts, payment_method, payment_status, amount, currency, updated_at,
           ingestion_ts, nullif(trim(batch_id, ' '), '') AS batch_id, nullif(trim(source_file, ' '), '') AS source_file,
           nullif(trim(source_system, ' '), '') AS source_system, broken
    FROM parsed_transactions
    WHERE ingestion_date <= '2025-05-09'
)
SELECT * EXCLUDE (broken) FROM known
QUALIFY broken = [] AND row_number() OVER (
    PARTITION BY transaction_id ORDER BY updated_at DESC, ingestion_ts DESC, order_id DESC, transaction_ts DESC,
    payment_method DESC, payment_status DESC, amount DESC, currency DESC, batch_id DESC, source_file DESC,
    source_system DESC) = 1
