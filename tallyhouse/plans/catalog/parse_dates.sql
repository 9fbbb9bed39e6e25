WITH written AS (
    SELECT feed_id, regexp_extract(lower(published_text),
        '^(?:mon|tues|wednes|thurs|fri|satur|sun)day, (.*)$', 1) AS text
    FROM catalog_feed
), styled AS (
    SELECT feed_id, regexp_extract_all(text, '\w+') AS part,
        CASE
            WHEN regexp_full_match(text, '[a-z]+ \d\d?, \d{4}') THEN 'month_first'
            WHEN regexp_full_match(text, '\d\d?\.\d\d?\.\d\d') THEN 'dotted'
            WHEN regexp_full_match(text, '\d\d? [a-z]+ \d{4}') THEN 'day_first'
        END AS style,
        ['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september',
            'october', 'november', 'december'] AS month_names
    FROM written
)
SELECT feed_id,
    try_cast(CASE
        WHEN part[3] = '0000' THEN NULL
        WHEN style = 'month_first'
            THEN part[3] || '-' || list_position(month_names, part[1]) || '-' || part[2]
        WHEN style = 'day_first'
            THEN part[3] || '-' || list_position(month_names, part[2]) || '-' || part[1]
        WHEN style = 'dotted'
            THEN if(part[3] <= '68', '20', '19') || part[3] || '-' || part[2] || '-' || part[1]
    END AS DATE) AS published_on,
    CASE WHEN published_on IS NOT NULL THEN style END AS date_style
FROM styled
