SELECT order_id,
    '{' || concat_ws(',',
        '"order_id":' || order_id,
        '"user_id":' || user_id,
        '"order_date":' || strftime(order_date, '"%Y-%m-%dT%H:%M:%S.%g"'),
        '"total_amount":' || total_amount,
        CASE WHEN status IS NOT NULL THEN '"status":' || to_json(status)::VARCHAR END,
        '"delivery_date":' || strftime(delivery_date, '"%Y-%m-%dT%H:%M:%S.%g"')
    ) || '}' AS payload
FROM shop_orders
