SELECT p.order_id, order_ts, transaction_id, transaction_ts, amount
FROM (SELECT DISTINCT order_id, order_ts FROM valid_orders) p
LEFT JOIN (
    SELECT DISTINCT transaction_id, order_id, transaction_ts, amount
    FROM valid_transactions WHERE payment_status = 'captured'
) c ON c.order_id = p.order_id AND transaction_ts BETWEEN order_ts AND order_ts + INTERVAL 30 MINUTE
