SELECT timezone('UTC', order_ts)::DATE AS order_date, state, category, count(*) AS orders,
       count(DISTINCT customer_id) AS customers, sum(quantity)::BIGINT AS units_sold,
       sum(quantity::DECIMAL(21,0) * o.unit_price)::DECIMAL(34,2) AS gross_revenue,
       sum(quantity::DECIMAL(21,0) * o.unit_price - discount_amount)::DECIMAL(35,2) AS net_revenue
FROM upserted_orders o
LEFT JOIN upserted_customers USING (customer_id)
LEFT JOIN upserted_products USING (product_id)
GROUP BY ALL
