WITH purchases AS (
    SELECT o.user_id, d.order_detail_id AS purchase_id, d.quantity, p.product_group,
        CASE WHEN regexp_full_match(p.list_price, ' *[+-]?\d{1,8}(\.\d{1,2})? *')
            THEN trim(p.list_price)::DECIMAL(10, 2) END AS price
    FROM order_details d
    JOIN shop_orders o USING (order_id)
    JOIN shop_users u USING (user_id)
    LEFT JOIN shop_products p USING (product_id)
), spent AS (
    SELECT user_id, product_group,
        coalesce(sum(price::DECIMAL(30, 2) * quantity), 0)::DECIMAL(20, 2) AS spend
    FROM purchases WHERE product_group IS NOT NULL
    GROUP BY ALL
), numbered AS (
    SELECT product_group, (row_number() OVER (ORDER BY product_group))::INTEGER AS column_no
    FROM (SELECT DISTINCT product_group FROM spent)
), cells AS (
    SELECT user_id, product_group, column_no, coalesce(spend, 0)::DECIMAL(20, 2) AS spend
    FROM (SELECT DISTINCT user_id FROM spent) CROSS JOIN numbered
    LEFT JOIN spent USING (user_id, product_group)
)
SELECT *,
    (coalesce(round_even(
        (spend * 1000000)::HUGEINT
            / nullif(sum(spend * 100) OVER (PARTITION BY user_id), 0)::HUGEINT, 0
    ), 0)::BIGINT * 0.01)::DECIMAL(20, 2) AS share_pct
FROM cells
