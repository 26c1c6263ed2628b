-- The fact table with short names for its measures, and its day type by flag and by key.
SELECT *,
       temperature_2m_max AS high,
       temperature_2m_min AS low,
       precipitation_sum AS rain,
       if(is_holiday, 'Holiday', 'Regular Day') AS day_type,
       if(holiday_id = 0, 'Regular Day', 'Holiday') AS keyed_day_type
FROM fact_daily_weather
