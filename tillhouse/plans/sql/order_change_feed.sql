SELECT order_id, if(s.order_id IS NULL, 'insert', 'update') AS change_type,
       if(s.order_id IS NULL, NULL, concat_ws(',',
           if(u.customer_id IS DISTINCT FROM s.customer_id, 'customer_id', NULL),
           if(u.product_id IS DISTINCT FROM s.product_id, 'product_id', NULL),
           if(u.order_ts IS DISTINCT FROM s.order_ts, 'order_ts', NULL),
           if(u.quantity IS DISTINCT FROM s.quantity, 'quantity', NULL),
           if(u.unit_price IS DISTINCT FROM s.unit_price, 'unit_price', NULL),
           if(u.discount_amount IS DISTINCT FROM s.discount_amount, 'discount_amount', NULL),
           if(u.order_status IS DISTINCT FROM s.order_status, 'order_status', NULL))) AS changed_fields,
       s.order_status AS old_status, u.order_status AS new_status,
       (u.quantity::DECIMAL(21,0) * u.unit_price - u.discount_amount - coalesce(s.net, 0))::DECIMAL(38,2) AS net_change,
       u.updated_at
FROM upserted_orders u LEFT JOIN order_facts s USING (order_id)
WHERE changed_fields IS DISTINCT FROM ''
