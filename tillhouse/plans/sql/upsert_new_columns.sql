WITH newest AS (
    SELECT *, ingestion_date >= '2025-05-09' AS is_wide FROM parsed_wide_orders
    QUALIFY row_number() OVER (
        PARTITION BY order_id, is_wide ORDER BY updated_at DESC, ingestion_ts DESC, customer_id DESC, product_id DESC,
        order_ts DESC, quantity DESC, unit_price DESC, discount_amount DESC, order_status DESC, sales_channel DESC,
        coupon_code DESC) = 1
)
SELECT order_id, customer_id, product_id, order_ts, quantity, unit_price, discount_amount, order_status, updated_at,
       if(is_wide, sales_channel, NULL) AS sales_channel, if(is_wide, coupon_code, NULL) AS coupon_code
FROM newest
WHERE broken = []
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, is_wide DESC) = 1
