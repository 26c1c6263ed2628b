-- The default city's rows of the fact table.
SELECT date_key, city, country_code, temperature_2m_max, temperature_2m_min, precipitation_sum,
       year, month, is_weekend, holiday_name, is_holiday
FROM fact_days
WHERE city = 'Kel''Ossua'
