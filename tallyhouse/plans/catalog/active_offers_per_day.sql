WITH ranges AS (
    SELECT feed_id, stock_quantity,
        CASE WHEN regexp_full_match(start_text, '\d{4}-\d\d?-\d\d?') AND start_text >= '0001'
            THEN try_cast(start_text AS DATE) END AS first_day,
        CASE WHEN regexp_full_match(end_text, '\d{4}-\d\d?-\d\d?') AND end_text >= '0001'
            THEN try_cast(end_text AS DATE) END AS last_day
    FROM catalog_feed
), covered AS (
    SELECT *, first_day + unnest(range(last_day - first_day + 1))::INTEGER AS offer_day FROM ranges
)
SELECT offer_day, count(*) AS active_offers,
    coalesce(sum(stock_quantity), 0)::BIGINT AS offered_stock
FROM covered
GROUP BY ALL
