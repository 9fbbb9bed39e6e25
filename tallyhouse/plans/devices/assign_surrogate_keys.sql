WITH typed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(purchase_date, '\d{4}-\d\d?-\d\d?')
            AND purchase_date >= '0001' THEN try_cast(purchase_date AS DATE) END AS purchase_date
    )
    FROM device_sales
)
SELECT row_no,
    (SELECT coalesce(max(order_id), 0) FROM shop_orders)
        + row_number() OVER (ORDER BY purchase_date NULLS LAST, row_no) AS order_id
FROM typed
