WITH purchases AS (
    SELECT o.user_id, d.order_detail_id AS purchase_id, o.order_date, d.quantity, p.product_name,
        p.list_price
    FROM order_details d
    JOIN shop_orders o USING (order_id)
    JOIN shop_users u USING (user_id)
    LEFT JOIN shop_products p USING (product_id)
), product_feedback AS (
    SELECT try_cast(regexp_extract(purchase_id, '^ *([+-]?\d+)(\.0+)? *$', 1) AS BIGINT) AS line_id,
        rating, review
    FROM customer_feedback WHERE kind = 'product'
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY feedback_id) = 1
), service_feedback AS (
    SELECT customer_id, rating, review
    FROM customer_feedback WHERE kind = 'service'
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY feedback_id) = 1
), channels AS (
    SELECT DISTINCT * FROM (SELECT user_id, unnest(contact_type_ids) AS id FROM shop_users)
    WHERE id IS NOT NULL
)
SELECT u.user_id, c.id AS contact_type_id, b.purchase_id, u.email, l.entry_name AS location_name,
    t.entry_name AS contact_type, b.order_date::DATE AS purchase_date, b.quantity, b.product_name,
    b.list_price, f.rating AS product_rating, s.rating AS service_rating
FROM shop_users u
LEFT JOIN channels c ON c.user_id = u.user_id
LEFT JOIN (FROM lookup_lists WHERE list_name = 'location') l ON l.entry_id = u.location_id
LEFT JOIN (FROM lookup_lists WHERE list_name = 'contact') t ON t.entry_id = c.id
LEFT JOIN service_feedback s ON s.customer_id = u.user_id
LEFT JOIN purchases b ON b.user_id = u.user_id
LEFT JOIN product_feedback f ON f.line_id = b.purchase_id
