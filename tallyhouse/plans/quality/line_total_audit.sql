SELECT order_detail_id, order_id, total_price,
    (price_per_unit::DECIMAL(21, 2) * quantity)::DECIMAL(21, 2) AS expected_total,
    (total_price - expected_total)::DECIMAL(22, 2) AS difference
FROM order_details
WHERE difference <> 0
