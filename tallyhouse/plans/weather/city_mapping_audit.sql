WITH measured AS (
    SELECT city, count(*) AS reading_count,
        (SELECT count(DISTINCT district) FROM lookup_lists
            WHERE list_name = 'city' AND entry_name = city) AS district_count
    FROM city_weather WHERE city IS NOT NULL
    GROUP BY city
)
SELECT city, if(district_count = 0, 'unmapped', 'ambiguous') AS problem,
    district_count, reading_count
FROM measured
WHERE district_count <> 1
