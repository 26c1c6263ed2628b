-- All observed holidays from the wettest down.
SELECT row_number() OVER (ORDER BY precipitation_mm DESC, date_key, city, holiday_name, max_temp_c) AS place,
       date_key, city, holiday_name, precipitation_mm, max_temp_c
FROM mart_extreme_weather_events
