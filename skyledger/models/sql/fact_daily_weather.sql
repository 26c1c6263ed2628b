-- The silver rows that have a country, once per variant of their holiday, numbered without gaps.
SELECT row_number() OVER (
           ORDER BY date_key, city, country_code, holiday_name,
                    temperature_2m_max, temperature_2m_min, precipitation_sum, is_holiday, holiday_id
       ) AS fact_id,
       date_key, location_id, coalesce(holiday_id, 0) AS holiday_id, city, country_code,
       temperature_2m_max, temperature_2m_min, precipitation_sum,
       is_holiday, holiday_name, is_weekend, year, month
FROM silver_weather_holidays
JOIN (SELECT location_id, city_name AS city, country_code FROM dim_location) USING (city, country_code)
LEFT JOIN dim_holiday USING (holiday_name, country_code)
