SELECT order_date, count(*) AS orders, sum(net)::DOUBLE / count(*) AS avg_net,
       sum(quantity)::DOUBLE / count(*) AS avg_quantity, sum(discount_amount)::DOUBLE / count(*) AS avg_discount
FROM order_facts
GROUP BY ALL
