SELECT category, order_status, count(*) AS orders, sum(quantity)::BIGINT AS units_sold,
       sum(discount_amount) AS discounts, sum(net) AS net_revenue
FROM order_facts
WHERE order_date BETWEEN '2025-03-01' AND '2025-03-31'
GROUP BY ALL
