WITH methods AS (
    SELECT lower(d.payment_method) AS payment_method, count(*) AS order_count,
        list_sort(list(DISTINCT d.payment_method)) AS spellings
    FROM device_sales d WHERE d.payment_method IS NOT NULL
    GROUP BY 1
)
SELECT *, row_number() OVER (ORDER BY order_count DESC, payment_method)::INTEGER AS place
FROM methods
