SELECT 'product_categories' AS table_name, count(*) AS row_count,
    3 * count(*) - (
        count(category_id) + count(category_name) + count(parent_category_id)
    ) AS null_cells,
    min(category_id) AS min_key, max(category_id) AS max_key
FROM product_categories
UNION ALL
SELECT 'shop_users' AS table_name, count(*) AS row_count,
    7 * count(*) - (
        count(user_id) + count(first_name) + count(last_name) + count(email) + count(phone) +
        count(registration_date) + count(loyalty_status)
    ) AS null_cells,
    min(user_id) AS min_key, max(user_id) AS max_key
FROM shop_users
UNION ALL
SELECT 'shop_products' AS table_name, count(*) AS row_count,
    7 * count(*) - (
        count(product_id) + count(product_name) + count(description) + count(category_id) +
        count(price) + count(stock_quantity) + count(creation_date)
    ) AS null_cells,
    min(product_id) AS min_key, max(product_id) AS max_key
FROM shop_products
UNION ALL
SELECT 'shop_orders' AS table_name, count(*) AS row_count,
    6 * count(*) - (
        count(order_id) + count(user_id) + count(order_date) + count(total_amount) +
        count(status) + count(delivery_date)
    ) AS null_cells,
    min(order_id) AS min_key, max(order_id) AS max_key
FROM shop_orders
UNION ALL
SELECT 'order_details' AS table_name, count(*) AS row_count,
    6 * count(*) - (
        count(order_detail_id) + count(order_id) + count(product_id) + count(quantity) +
        count(price_per_unit) + count(total_price)
    ) AS null_cells,
    min(order_detail_id) AS min_key, max(order_detail_id) AS max_key
FROM order_details
