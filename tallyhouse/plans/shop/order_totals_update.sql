WITH recomputed AS (
    SELECT o.order_id, o.user_id, o.status, o.total_amount AS previous_total,
        coalesce(sum(d.total_price), 0)::DECIMAL(20, 2) AS total_amount
    FROM shop_orders o LEFT JOIN order_details d USING (order_id)
    GROUP BY ALL
)
SELECT *, previous_total <> total_amount AS changed FROM recomputed
