WITH purchases AS (
    SELECT o.user_id, d.order_detail_id AS purchase_id, p.product_name
    FROM order_details d
    JOIN shop_orders o USING (order_id)
    JOIN shop_users u USING (user_id)
    LEFT JOIN shop_products p USING (product_id)
), product_feedback AS (
    SELECT try_cast(regexp_extract(purchase_id, '^ *([+-]?\d+)(\.0+)? *$', 1) AS BIGINT) AS line_id,
        rating, review
    FROM customer_feedback WHERE kind = 'product'
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY feedback_id) = 1
), stats AS (
    SELECT product_name,
        (round_even(100 * sum(rating) / nullif(count(rating), 0), 0)::BIGINT * 0.01)::DECIMAL(12, 2)
            AS mean_rating,
        count(rating) AS rating_count
    FROM purchases LEFT JOIN product_feedback ON line_id = purchase_id
    WHERE product_name IS NOT NULL
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY rating_count DESC, product_name)::INTEGER AS place, *
FROM stats
QUALIFY place <= 10
