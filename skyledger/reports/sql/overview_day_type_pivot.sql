-- Each city's highs and chances of rain with a column per day type.
SELECT city,
       round(avg(avg_max_temp) FILTER (day_type = 'Holiday')::DECIMAL(18, 10), 1)::DOUBLE AS holiday_max_temp,
       round(avg(avg_max_temp) FILTER (day_type != 'Holiday')::DECIMAL(18, 10), 1)::DOUBLE AS regular_max_temp,
       round(avg(pct_rainy) FILTER (day_type = 'Holiday')::DECIMAL(18, 10), 1)::DOUBLE AS holiday_pct_rainy,
       round(avg(pct_rainy) FILTER (day_type != 'Holiday')::DECIMAL(18, 10), 1)::DOUBLE AS regular_pct_rainy
FROM mart_weather_summary
JOIN mart_rain_probability USING (city, country_code, day_type)
GROUP BY ALL
