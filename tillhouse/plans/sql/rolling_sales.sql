WITH calendar AS (
    SELECT category, unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS day
    FROM order_facts GROUP BY category
)
SELECT c.category, day AS order_date,
       coalesce(sum(net) FILTER (f.order_date = day), 0) AS net_revenue,
       coalesce(sum(net) FILTER (f.order_date > day - 7), 0) AS net_revenue_7d,
       coalesce(sum(net) FILTER (order_month = date_trunc('month', day)), 0) AS net_revenue_mtd,
       count(DISTINCT customer_id) FILTER (f.order_date > day - 7) AS customers_7d
FROM calendar c
LEFT JOIN order_facts f ON f.category IS NOT DISTINCT FROM c.category AND f.order_date BETWEEN day - 31 AND day
GROUP BY c.category, day
