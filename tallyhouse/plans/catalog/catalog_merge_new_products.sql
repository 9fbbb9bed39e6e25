WITH offers AS (
    SELECT feed_id, stock_quantity, string_split(offer_text, '|')[1] AS product_name,
        CASE WHEN regexp_full_match(price_text, ' *[+-]?\d{1,8}(\.\d{1,2})? *')
            THEN trim(price_text)::DECIMAL(10, 2) END AS price
    FROM catalog_feed
), kept AS (
    SELECT * FROM offers
    WHERE length(product_name) BETWEEN 1 AND 255
        AND price IS NOT NULL AND stock_quantity IS NOT NULL
    QUALIFY feed_id = min(feed_id) OVER (PARTITION BY product_name)
)
SELECT product_id, product_name, price, stock_quantity, NULL::BIGINT AS feed_id FROM shop_products
UNION ALL
SELECT (SELECT coalesce(max(product_id), 0) FROM shop_products)
        + row_number() OVER (ORDER BY feed_id),
    product_name, price, stock_quantity, feed_id
FROM kept ANTI JOIN shop_products USING (product_name)
