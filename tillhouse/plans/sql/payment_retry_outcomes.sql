WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY transaction_ts, transaction_id) AS attempt,
           count(*) OVER (PARTITION BY order_id) AS tries
    FROM stored_transactions
),
rescues AS (
    SELECT * FROM numbered WHERE attempt > 1 AND payment_status IN ('authorized', 'captured', 'refunded')
    QUALIFY attempt = min(attempt) OVER (PARTITION BY order_id)
)
SELECT f.payment_method AS first_method, count(*) AS orders, sum(f.tries)::BIGINT AS attempts,
       count(*) FILTER (f.payment_status = 'failed') AS first_failed, count(r.attempt) AS recovered,
       count(r.attempt) FILTER (r.payment_method IS DISTINCT FROM f.payment_method) AS switched_method,
       recovered / nullif(first_failed, 0) AS recovery_rate
FROM numbered f LEFT JOIN rescues r ON r.order_id = f.order_id AND f.payment_status = 'failed'
WHERE f.attempt = 1
GROUP BY f.payment_method
