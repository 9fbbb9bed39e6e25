SELECT 'shop_users' AS table_name, user_id AS row_id, coalesce(loyalty_status, 'None') AS status,
    coalesce(registration_date, TIMESTAMP '2025-01-09 00:00:00') AS created_at
FROM shop_users
UNION ALL
SELECT 'shop_orders', order_id, coalesce(status, 'Pending'),
    coalesce(order_date, TIMESTAMP '2025-01-09 00:00:00')
FROM shop_orders
