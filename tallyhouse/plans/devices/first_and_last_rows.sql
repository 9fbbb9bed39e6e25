SELECT side, row_number() OVER (PARTITION BY side ORDER BY row_no)::INTEGER AS place,
    row_no, customer_id, sku, purchase_date, total_price
FROM (
    (SELECT 'first' AS side, * FROM device_sales ORDER BY row_no LIMIT 5)
    UNION ALL
    (SELECT 'last', * FROM device_sales ORDER BY row_no DESC LIMIT 5)
)
