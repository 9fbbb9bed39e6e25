WITH districts AS (
    SELECT entry_name AS city, arg_min(district, entry_id) AS district
    FROM lookup_lists WHERE list_name = 'city' AND district IS NOT NULL
    GROUP BY ALL
), daily AS (
    SELECT city, district, round_even(((temp_high + temp_low) * 10)::BIGINT / 2, 0) AS tenths
    FROM city_weather JOIN districts USING (city)
    WHERE temp_high IS NOT NULL AND temp_low IS NOT NULL
)
SELECT city, district, (tenths::BIGINT * 0.1)::DECIMAL(5, 1) AS daily_temp FROM daily
