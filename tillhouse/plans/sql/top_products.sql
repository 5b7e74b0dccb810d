SELECT order_month, state,
       (row_number() OVER (PARTITION BY order_month, state ORDER BY sum(net) DESC, product_id))::INTEGER AS place,
       product_id, product_name, sum(quantity)::BIGINT AS units_sold, sum(net) AS net_revenue
FROM order_facts
WHERE order_status <> 'cancelled' AND product_id IS NOT NULL
GROUP BY order_month, state, product_id, product_name
QUALIFY place <= 10
