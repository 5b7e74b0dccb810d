SELECT transaction_id, order_id, amount, transaction_ts, lag(transaction_id) OVER same AS repeats_transaction_id,
       (epoch_us(transaction_ts) - epoch_us(lag(transaction_ts) OVER same)) / 1e6 AS seconds_apart
FROM stored_transactions
WHERE payment_status = 'captured'
WINDOW same AS (PARTITION BY order_id, amount ORDER BY transaction_ts, transaction_id)
QUALIFY seconds_apart <= 3600
