WITH offers AS (
    SELECT feed_id, stock_quantity, string_split(offer_text, '|')[1] AS product_name,
        coalesce(string_split(offer_text, '|')[2], 'empty') AS description,
        CASE WHEN regexp_full_match(price_text, ' *[+-]?\d{1,8}(\.\d{1,2})? *')
            THEN trim(price_text)::DECIMAL(10, 2) END AS price
    FROM catalog_feed
), kept AS (
    SELECT * FROM offers
    WHERE length(product_name) BETWEEN 1 AND 255
        AND price IS NOT NULL AND stock_quantity IS NOT NULL
    QUALIFY feed_id = min(feed_id) OVER (PARTITION BY product_name)
)
SELECT row_number() OVER (ORDER BY feed_id) AS product_id,
    product_name, description, price, stock_quantity, feed_id
FROM kept
