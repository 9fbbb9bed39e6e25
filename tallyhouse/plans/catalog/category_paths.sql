WITH RECURSIVE rooted AS (
    SELECT category_id, category_id AS root_id, 1 AS depth, [category_name] AS category_path
    FROM product_categories WHERE parent_category_id IS NULL
    UNION ALL
    SELECT c.category_id, r.root_id, r.depth + 1, list_append(r.category_path, c.category_name)
    FROM product_categories c JOIN rooted r ON c.parent_category_id = r.category_id
)
SELECT category_id, root_id, depth, category_path
FROM product_categories LEFT JOIN rooted USING (category_id)
