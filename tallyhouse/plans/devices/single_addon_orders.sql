WITH listed AS (
    SELECT *, [trim(item, ' ') FOR item IN string_split(addons, ',') IF trim(item, ' ') <> '']
        AS items
    FROM device_sales
)
SELECT row_no, customer_id, items[1] AS addon, addon_total FROM listed WHERE len(items) = 1
