WITH RECURSIVE subtree AS (
    SELECT category_id AS top_id, category_id FROM product_categories
    UNION
    SELECT s.top_id, c.category_id
    FROM subtree s JOIN product_categories c ON c.parent_category_id = s.category_id
)
SELECT s.top_id AS category_id, count(d.order_detail_id) AS line_count,
    coalesce(sum(d.quantity), 0)::BIGINT AS total_quantity,
    coalesce(sum(d.total_price), 0)::DECIMAL(20, 2) AS total_amount
FROM subtree s
LEFT JOIN shop_products p ON p.category_id = s.category_id
LEFT JOIN order_details d ON d.product_id = p.product_id
GROUP BY s.top_id
