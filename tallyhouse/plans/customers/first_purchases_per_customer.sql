WITH purchases AS (
    SELECT o.user_id, d.order_detail_id AS purchase_id, d.product_id,
        CASE WHEN regexp_full_match(p.list_price, ' *[+-]?\d{1,8}(\.\d{1,2})? *')
            THEN trim(p.list_price)::DECIMAL(10, 2) END AS price
    FROM order_details d
    JOIN shop_orders o USING (order_id)
    JOIN shop_users u USING (user_id)
    LEFT JOIN shop_products p USING (product_id)
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY purchase_id)::INTEGER AS place,
    purchase_id, product_id, price
FROM purchases
QUALIFY place <= 5
