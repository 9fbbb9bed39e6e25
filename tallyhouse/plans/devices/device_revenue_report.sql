WITH typed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(purchase_date, '\d{4}-\d\d?-\d\d?')
            AND purchase_date >= '0001' THEN try_cast(purchase_date AS DATE) END AS purchase_date
    )
    FROM device_sales
)
SELECT section, group_value, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue
FROM (
    SELECT 'shipping' AS section, shipping_type AS group_value, total_price AS amount FROM typed
    UNION ALL SELECT 'product', product_type, total_price FROM typed
    UNION ALL SELECT 'addon_month', month(purchase_date)::VARCHAR, addon_total FROM typed
    UNION ALL SELECT 'addon_quarter', quarter(purchase_date)::VARCHAR, addon_total FROM typed
)
WHERE group_value IS NOT NULL
GROUP BY ALL
