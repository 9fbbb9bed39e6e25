SELECT DISTINCT column_name, found_value
FROM device_sales UNPIVOT INCLUDE NULLS (
    found_value FOR column_name IN (
        gender, loyalty_member, product_type, sku, order_status, payment_method, shipping_type
    )
)
