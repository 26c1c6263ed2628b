-- The ten wettest holidays of each city.
SELECT city,
       row_number() OVER (
           PARTITION BY city ORDER BY precipitation_mm DESC, date_key, holiday_name, max_temp_c
       )::INT AS place,
       date_key, holiday_name, precipitation_mm, max_temp_c
FROM mart_extreme_weather_events
QUALIFY place <= 10
