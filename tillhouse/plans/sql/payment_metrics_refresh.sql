SELECT timezone('UTC', order_ts)::DATE AS order_date, payment_method, payment_status, count(*) AS transactions,
       sum(amount)::DECIMAL(23,2) AS amount
FROM upserted_transactions LEFT JOIN upserted_orders USING (order_id)
GROUP BY ALL
