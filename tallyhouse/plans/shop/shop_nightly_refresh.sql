SELECT o.order_date::DATE AS order_date_sk,
    count(DISTINCT [o.user_id, d.product_id]) AS mart_rows,
    count(DISTINCT o.user_id) AS buyers,
    count(*) AS line_count,
    sum(d.quantity)::BIGINT AS total_quantity,
    sum(d.total_price)::DECIMAL(20, 2) AS total_amount
FROM order_details d JOIN shop_orders o USING (order_id)
GROUP BY ALL
