WITH preferred AS (
    SELECT customer_id, lower(payment_method) AS method
    FROM device_sales WHERE payment_method IS NOT NULL
    GROUP BY customer_id, method
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, method) = 1
)
SELECT customer_id, method AS preferred_payment,
    coalesce(sum(total_price), 0)::DECIMAL(20, 2) AS total_spend,
    coalesce(sum(addon_total), 0)::DECIMAL(20, 2) AS addon_spend
FROM device_sales LEFT JOIN preferred USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY ALL
