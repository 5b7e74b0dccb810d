SELECT entity, timezone('UTC', coalesce(order_ts, transaction_ts, event_ts))::DATE AS business_date,
       count(*) AS row_count,
       (business_date - lag(business_date) OVER (PARTITION BY entity ORDER BY business_date))::INTEGER
           AS days_since_previous
FROM all_stored
WHERE entity IN ('orders', 'transactions', 'events')
GROUP BY entity, business_date
