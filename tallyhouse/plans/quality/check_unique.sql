SELECT * FROM (
    SELECT 'shop_users', 'email', email::VARCHAR, count(*)
    FROM shop_users GROUP BY email HAVING count(*) > 1
    UNION ALL
    SELECT 'shop_products', 'product_name', product_name::VARCHAR, count(*)
    FROM shop_products GROUP BY product_name HAVING count(*) > 1
    UNION ALL
    SELECT 'customer_feedback', 'feedback_id', feedback_id::VARCHAR, count(*)
    FROM customer_feedback GROUP BY feedback_id HAVING count(*) > 1
) AS findings(table_name, column_name, key_value, occurrences)
