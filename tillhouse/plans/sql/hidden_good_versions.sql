SELECT v.* EXCLUDE (broken), l.updated_at AS rejected_updated_at, array_to_string(l.broken, ',') AS rejection_reasons
FROM valid_orders v JOIN latest_orders l ON l.order_id = v.order_id AND l.broken <> []
QUALIFY row_number() OVER (
    PARTITION BY v.order_id ORDER BY v.updated_at DESC, v.batch_date DESC, v.customer_id DESC, v.product_id DESC,
    v.order_ts DESC, v.quantity DESC, v.unit_price DESC, v.discount_amount DESC, v.order_status DESC) = 1
