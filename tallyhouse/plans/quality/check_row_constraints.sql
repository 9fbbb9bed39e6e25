SELECT * FROM (
    SELECT 'shop_users', user_id, 'first_name', 'max_length' FROM shop_users
    WHERE length(first_name) > 255
    UNION ALL
    SELECT 'shop_users', user_id, 'last_name', 'max_length' FROM shop_users
    WHERE length(last_name) > 255
    UNION ALL
    SELECT 'shop_users', user_id, 'email', 'max_length' FROM shop_users
    WHERE length(email) > 255
    UNION ALL
    SELECT 'shop_users', user_id, 'phone', 'max_length' FROM shop_users
    WHERE length(phone) > 20
    UNION ALL
    SELECT 'shop_products', product_id, 'product_name', 'max_length' FROM shop_products
    WHERE length(product_name) > 255
    UNION ALL
    SELECT 'shop_users', user_id, 'loyalty_status', 'allowed_values' FROM shop_users
    WHERE loyalty_status NOT IN ('Gold', 'Silver', 'Bronze', 'None')
    UNION ALL
    SELECT 'shop_orders', order_id, 'status', 'allowed_values' FROM shop_orders
    WHERE status NOT IN ('Pending', 'Completed', 'Cancelled', 'Shipped', 'Processing')
    UNION ALL
    SELECT 'catalog_feed', feed_id, 'offer_text', 'not_null' FROM catalog_feed
    WHERE offer_text IS NULL
    UNION ALL
    SELECT 'catalog_feed', feed_id, 'price_text', 'not_null' FROM catalog_feed
    WHERE price_text IS NULL
    UNION ALL
    SELECT 'catalog_feed', feed_id, 'stock_quantity', 'not_null' FROM catalog_feed
    WHERE stock_quantity IS NULL
) AS findings(table_name, row_id, column_name, rule_name)
