SELECT word, count(*) AS word_count
FROM (SELECT unnest(string_split(product_name, ' ')) AS word FROM shop_products)
GROUP BY word
ORDER BY word_count DESC, word
