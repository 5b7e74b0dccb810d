WITH checked AS (
    SELECT order_id, concat_ws(',',
        if(product_id <> '', NULL, 'missing_product_id'),
        if(order_status IN ('created', 'paid', 'shipped', 'delivered', 'cancelled'), NULL, 'unknown_status'),
        if(discount_amount <= gross, NULL, 'discount_above_gross'),
        if(quantity < 50, NULL, 'bulk_quantity')) AS failed_rules
    FROM order_facts
)
SELECT order_id, failed_rules = '' AS accepted, failed_rules FROM checked
