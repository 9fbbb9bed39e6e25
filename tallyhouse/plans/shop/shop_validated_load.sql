WITH faults AS (
    SELECT user_id, email,
        CASE
            WHEN greatest(length(first_name), length(last_name), length(email)) > 255
                OR length(phone) > 20 THEN 'too_long'
            WHEN loyalty_status NOT IN ('Gold', 'Silver', 'Bronze', 'None') THEN 'bad_status'
        END AS fault
    FROM shop_users
), checked_users AS (
    SELECT user_id,
        coalesce(fault, CASE WHEN user_id > min(user_id) OVER (PARTITION BY email, fault)
            THEN 'duplicate_email' END) AS reason
    FROM faults
), checked_orders AS (
    SELECT o.order_id,
        CASE
            WHEN o.status NOT IN ('Pending', 'Completed', 'Cancelled', 'Shipped', 'Processing')
                THEN 'bad_status'
            WHEN o.user_id IS NOT NULL AND u.user_id IS NULL THEN 'no_user'
        END AS reason
    FROM shop_orders o
    LEFT JOIN (FROM checked_users WHERE reason IS NULL) u ON u.user_id = o.user_id
), checked_lines AS (
    SELECT d.order_detail_id,
        CASE
            WHEN d.order_id IS NOT NULL AND o.order_id IS NULL THEN 'no_order'
            WHEN d.product_id IS NOT NULL AND p.product_id IS NULL THEN 'no_product'
        END AS reason
    FROM order_details d
    LEFT JOIN (FROM checked_orders WHERE reason IS NULL) o ON o.order_id = d.order_id
    LEFT JOIN shop_products p ON p.product_id = d.product_id
)
SELECT * FROM (
    SELECT 'shop_users' AS table_name, user_id AS row_id, reason FROM checked_users
    UNION ALL SELECT 'shop_orders', order_id, reason FROM checked_orders
    UNION ALL SELECT 'order_details', order_detail_id, reason FROM checked_lines
)
WHERE reason IS NOT NULL
