WITH typed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(purchase_date, '\d{4}-\d\d?-\d\d?')
            AND purchase_date >= '0001' THEN try_cast(purchase_date AS DATE) END AS purchase_date
    )
    FROM device_sales
)
SELECT ['age_gender', 'gender', 'age'][grouping(gender, age) + 1] AS grouped_by, gender, age,
    (max(unit_price) - min(unit_price))::DECIMAL(11, 2) AS unit_price_spread,
    (max(total_price) - min(total_price))::DECIMAL(11, 2) AS total_price_spread
FROM typed
WHERE purchase_date = DATE '2024-09-03' AND NOT contains(addons, ',')
GROUP BY GROUPING SETS (gender, age, (gender, age))
