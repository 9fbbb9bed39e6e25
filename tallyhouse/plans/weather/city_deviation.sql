WITH districts AS (
    SELECT entry_name AS city, arg_min(district, entry_id) AS district
    FROM lookup_lists WHERE list_name = 'city' AND district IS NOT NULL
    GROUP BY ALL
), daily AS (
    SELECT city, district, round_even(((temp_high + temp_low) * 10)::BIGINT / 2, 0) AS tenths
    FROM city_weather JOIN districts USING (city)
    WHERE temp_high IS NOT NULL AND temp_low IS NOT NULL
), cities AS (
    SELECT city, district, round_even(sum(tenths) / count(*), 0) AS tenths, count(*) AS readings
    FROM daily
    GROUP BY city, district
), compared AS (
    SELECT *, round_even(sum(tenths) OVER alike / count(*) OVER alike, 0) AS district_tenths
    FROM cities
    WINDOW alike AS (PARTITION BY district)
)
SELECT city, (tenths::BIGINT * 0.1)::DECIMAL(5, 1) AS avg_city_temp, district,
    ((tenths - district_tenths)::BIGINT * 0.1)::DECIMAL(5, 1) AS city_temp_deviation,
    (district_tenths::BIGINT * 0.1)::DECIMAL(5, 1) AS avg_district_temp
FROM compared
