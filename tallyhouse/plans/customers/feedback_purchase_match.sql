SELECT DISTINCT feedback_id, rating, order_detail_id, product_id
FROM customer_feedback
LEFT JOIN order_details ON order_detail_id
    = try_cast(regexp_extract(purchase_id, '^ *([+-]?\d+)(\.0+)? *$', 1) AS BIGINT)
WHERE kind = 'product'
