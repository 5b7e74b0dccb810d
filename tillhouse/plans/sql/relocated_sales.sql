WITH versions AS (
    SELECT customer_id, state, updated_at FROM (FROM stored_customers UNION ALL BY NAME FROM valid_customers)
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, updated_at
        ORDER BY batch_date DESC, email DESC, full_name DESC, city DESC, state DESC, created_at DESC) = 1),
located AS (
    SELECT order_id, customer_id, order_month, net, list(v.state ORDER BY v.updated_at) AS states,
           count(*) FILTER (v.updated_at <= order_ts) AS known
    FROM order_facts JOIN versions v USING (customer_id)
    GROUP BY ALL)
SELECT order_month, states[greatest(known, 1)] AS state_then, state AS state_now,
       count(*) AS orders, sum(net) AS net_revenue
FROM located JOIN upserted_customers USING (customer_id)
WHERE state_then IS DISTINCT FROM state_now
GROUP BY ALL
