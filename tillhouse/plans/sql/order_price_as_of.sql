SELECT order_id, o.product_id, order_ts, o.unit_price, p.unit_price AS list_price, p.updated_at AS listed_at,
       o.unit_price - p.unit_price AS price_gap
FROM accepted_orders o
LEFT JOIN (FROM stored_products UNION ALL BY NAME FROM valid_products) p
       ON p.product_id = o.product_id AND p.updated_at <= order_ts
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY p.updated_at DESC, p.batch_date DESC, p.unit_price DESC) = 1
