WITH current_orders AS (
    SELECT * FROM valid_orders
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY updated_at DESC, batch_date DESC, customer_id DESC, product_id DESC,
        order_ts DESC, quantity DESC, unit_price DESC, discount_amount DESC, order_status DESC) = 1
)
SELECT timezone('UTC', order_ts)::DATE AS order_date, state, category, count(*) AS orders,
       count(DISTINCT customer_id) AS customers, sum(quantity)::BIGINT AS units_sold,
       sum(quantity::DECIMAL(21,0) * o.unit_price)::DECIMAL(34,2) AS gross_revenue,
       sum(quantity::DECIMAL(21,0) * o.unit_price - discount_amount)::DECIMAL(35,2) AS net_revenue
FROM current_orders o
LEFT JOIN stored_customers USING (customer_id)
LEFT JOIN stored_products USING (product_id)
GROUP BY ALL
