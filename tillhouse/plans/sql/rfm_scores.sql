WITH buyers AS (
    SELECT customer_id, max(order_ts) AS last_order_ts, count(*) AS orders, sum(net)::DECIMAL(35,2) AS lifetime_value
    FROM order_facts WHERE order_status <> 'cancelled' GROUP BY ALL
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY last_order_ts) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY lifetime_value) - 1) // count(*) OVER ())::INTEGER AS value_score
FROM buyers
