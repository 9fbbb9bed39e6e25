SELECT DISTINCT city, reading_date, temp_high, temp_low FROM city_weather
