SELECT *, timezone('UTC', order_ts)::DATE AS order_date
FROM incremented_orders
