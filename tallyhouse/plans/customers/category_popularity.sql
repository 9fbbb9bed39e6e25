WITH purchases AS (
    SELECT o.user_id, d.order_detail_id AS purchase_id, p.product_group
    FROM order_details d
    JOIN shop_orders o USING (order_id)
    JOIN shop_users u USING (user_id)
    LEFT JOIN shop_products p USING (product_id)
)
SELECT product_group, count(*) AS purchases,
    row_number() OVER (ORDER BY count(*) DESC, product_group)::INTEGER AS place
FROM purchases
WHERE product_group IS NOT NULL
GROUP BY product_group
