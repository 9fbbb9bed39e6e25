SELECT * FROM (
    SELECT 'product_categories', 'parent_category_id', category_id, parent_category_id
    FROM product_categories WHERE parent_category_id IS NOT NULL
        AND parent_category_id NOT IN (SELECT category_id FROM product_categories)
    UNION ALL
    SELECT 'shop_products', 'category_id', product_id, category_id
    FROM shop_products WHERE category_id IS NOT NULL
        AND category_id NOT IN (SELECT category_id FROM product_categories)
    UNION ALL
    SELECT 'shop_orders', 'user_id', order_id, user_id
    FROM shop_orders WHERE user_id IS NOT NULL
        AND user_id NOT IN (SELECT user_id FROM shop_users)
    UNION ALL
    SELECT 'order_details', 'order_id', order_detail_id, order_id
    FROM order_details WHERE order_id IS NOT NULL
        AND order_id NOT IN (SELECT order_id FROM shop_orders)
    UNION ALL
    SELECT 'order_details', 'product_id', order_detail_id, product_id
    FROM order_details WHERE product_id IS NOT NULL
        AND product_id NOT IN (SELECT product_id FROM shop_products)
) AS findings(table_name, column_name, row_id, missing_id)
