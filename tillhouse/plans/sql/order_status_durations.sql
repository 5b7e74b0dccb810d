WITH statuses AS (
    SELECT * FROM valid_orders WHERE order_status IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, updated_at ORDER BY batch_date DESC, order_status DESC) = 1
),
changes AS (
    SELECT * FROM statuses
    QUALIFY order_status IS DISTINCT FROM lag(order_status) OVER (PARTITION BY order_id ORDER BY updated_at)
),
steps AS (
    SELECT lag(order_status) OVER w AS from_status, order_status AS to_status,
           epoch_us(updated_at) - epoch_us(lag(updated_at) OVER w) AS micros
    FROM changes WINDOW w AS (PARTITION BY order_id ORDER BY updated_at)
)
SELECT from_status, to_status, count(*) AS transitions, sum(micros)::DOUBLE / count(*) / 1e6 AS avg_seconds,
       median(micros) / 1e6 AS median_seconds, max(micros) / 1e6 AS max_seconds
FROM steps
WHERE from_status IS NOT NULL
GROUP BY ALL
