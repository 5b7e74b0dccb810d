SELECT customer_id, count(*) AS orders,
       sum(quantity::DECIMAL(21,0) * unit_price - discount_amount)::DECIMAL(35,2) AS lifetime_value,
       max(order_ts) AS last_order_ts
FROM streamed_orders
WHERE order_status <> 'cancelled'
GROUP BY ALL
