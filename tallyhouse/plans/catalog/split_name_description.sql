SELECT feed_id, string_split(offer_text, '|')[1] AS product_name,
    string_split(offer_text || '|empty', '|')[2] AS description
FROM catalog_feed
