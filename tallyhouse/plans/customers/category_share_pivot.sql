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
), matrix AS (
    SELECT user_id,
        sum(if(product_group = 'Apparel', spend, 0))::DECIMAL(20, 2) AS apparel,
        sum(if(product_group = 'Devices', spend, 0))::DECIMAL(20, 2) AS devices,
        sum(if(product_group = 'Garden', spend, 0))::DECIMAL(20, 2) AS garden,
        sum(if(product_group = 'Kitchen', spend, 0))::DECIMAL(20, 2) AS kitchen,
        sum(if(product_group = 'Reading', spend, 0))::DECIMAL(20, 2) AS reading,
        sum(if(product_group IN ('Apparel', 'Devices', 'Garden', 'Kitchen', 'Reading'), 0, spend))
            ::DECIMAL(20, 2) AS other_groups
    FROM spent
    GROUP BY user_id
), totalled AS (
    SELECT *, apparel + devices + garden + kitchen + reading + other_groups AS whole FROM matrix
)
SELECT user_id,
    (coalesce(round_even(
        (COLUMNS(* EXCLUDE (user_id, whole)) * 1000000)::HUGEINT / nullif(whole * 100, 0)::HUGEINT,
        0
    ), 0)::BIGINT * 0.01)::DECIMAL(20, 2)
FROM totalled
