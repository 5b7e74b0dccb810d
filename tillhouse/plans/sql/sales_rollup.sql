SELECT (3 - grouping(order_month) - grouping(state) - grouping(category))::INTEGER AS depth,
       order_month, state, category, count(*) AS orders, count(DISTINCT customer_id) AS customers,
       sum(quantity)::BIGINT AS units_sold, sum(net) AS net_revenue
FROM order_facts
GROUP BY ROLLUP (order_month, state, category)
HAVING count(*) > 0
