WITH plates AS (
    -- The letters are the twelve Cyrillic capitals that plates may carry.
    SELECT feed_id, regexp_extract(delivery_note,
        '^([АВЕКМНОРСТУХ]\d\d\d[АВЕКМНОРСТУХ]{2})(\d\d\d?)$', ['number', 'region']) AS plate
    FROM catalog_feed
)
SELECT plate.region AS region_code, count(*) AS note_count,
    count(DISTINCT plate.number) AS plate_count
FROM plates
WHERE plate.number <> ''
GROUP BY ALL
