SELECT string_split(offer_text, '|')[1] AS product_name, feed_id, price_text, stock_quantity
FROM catalog_feed
WHERE offer_text IS NOT NULL
QUALIFY feed_id = min(feed_id) OVER (PARTITION BY product_name)
