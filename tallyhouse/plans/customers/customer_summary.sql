WITH purchases AS (
    SELECT o.user_id, d.order_detail_id AS purchase_id, d.quantity,
        CASE WHEN regexp_full_match(p.list_price, ' *[+-]?\d{1,8}(\.\d{1,2})? *')
            THEN trim(p.list_price)::DECIMAL(10, 2) END AS price
    FROM order_details d
    JOIN shop_orders o USING (order_id)
    JOIN shop_users u USING (user_id)
    LEFT JOIN shop_products p USING (product_id)
), product_feedback AS (
    SELECT try_cast(regexp_extract(purchase_id, '^ *([+-]?\d+)(\.0+)? *$', 1) AS BIGINT) AS line_id,
        rating, review
    FROM customer_feedback WHERE kind = 'product'
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY feedback_id) = 1
)
SELECT u.user_id, count(b.purchase_id) AS purchases,
    coalesce(
        sum(b.price::DECIMAL(30, 2) * b.quantity * (100 - coalesce(g.discount, 0)) * 0.01), 0
    )::DECIMAL(24, 4) AS discounted_spend,
    count(f.line_id) AS reviewed_purchases
FROM shop_users u
LEFT JOIN (FROM lookup_lists WHERE list_name = 'segment') g ON g.entry_id = u.segment_id
LEFT JOIN purchases b ON b.user_id = u.user_id
LEFT JOIN product_feedback f ON f.line_id = b.purchase_id
GROUP BY u.user_id
