SELECT order_id,
    order_date::DATE AS order_day,
    strftime(order_date, '%Y%m%d')::INTEGER AS day_key,
    month(order_date)::INTEGER AS order_month,
    quarter(order_date)::INTEGER AS order_quarter,
    hour(order_date)::INTEGER AS order_hour
FROM shop_orders
