WITH described AS (
    SELECT column_name, row_number() OVER ()::INTEGER AS column_no,
        lower(column_type).replace('varchar', 'string').replace('integer', 'int') AS data_type
    FROM (DESCRIBE device_sales)
), cells AS (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM device_sales)
    ON COLUMNS(*) INTO NAME column_name VALUE cell
)
SELECT column_name, column_no, data_type, (SELECT count(*) FROM device_sales) AS row_count,
    count(cell) AS non_null_count, count(DISTINCT cell) AS distinct_count
FROM described LEFT JOIN cells USING (column_name)
GROUP BY column_name, column_no, data_type
