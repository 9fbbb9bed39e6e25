WITH typed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(purchase_date, '\d{4}-\d\d?-\d\d?')
            AND purchase_date >= '0001' THEN try_cast(purchase_date AS DATE) END AS purchase_date
    )
    FROM device_sales
)
SELECT grain, period, coalesce(amount, 0)::DECIMAL(20, 2) AS addon_revenue
FROM (
    SELECT 'month' AS grain, strftime(purchase_date, '%Y-%m') AS period, sum(addon_total) AS amount
    FROM typed GROUP BY ALL
    UNION ALL
    SELECT 'quarter', strftime(purchase_date, '%Y-Q') || quarter(purchase_date), sum(addon_total)
    FROM typed GROUP BY ALL
    UNION ALL
    SELECT 'total', 'all', sum(addon_total) FROM typed
)
WHERE period IS NOT NULL
