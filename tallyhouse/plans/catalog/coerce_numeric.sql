SELECT feed_id,
    CASE WHEN regexp_full_match(price_text, ' *[+-]?\d{1,8}(\.\d{1,2})? *')
        THEN trim(price_text)::DECIMAL(10, 2) END AS price,
    price_text IS NOT NULL AND price IS NULL AS unreadable
FROM catalog_feed
