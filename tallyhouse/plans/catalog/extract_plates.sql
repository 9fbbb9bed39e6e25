WITH plates AS (
    -- The letters are the twelve Cyrillic capitals that plates may carry.
    SELECT feed_id, regexp_extract(delivery_note,
        '([АВЕКМНОРСТУХ]\d\d\d[АВЕКМНОРСТУХ]{2})(\d\d\d?)', ['number', 'region']) AS plate
    FROM catalog_feed
)
SELECT feed_id, plate.number AS plate_number, plate.region AS region_code
FROM plates
WHERE plate.number <> ''
