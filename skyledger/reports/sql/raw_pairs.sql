-- Each uncleaned weather row once per calendar row of its day and exact country code.
SELECT reading.*, holiday_name, if(holiday_date IS NULL, 'Regular Day', 'Holiday') AS day_type
FROM raw_readings AS reading
LEFT JOIN bronze_holidays AS entry
       ON entry.country_code = reading.country_code AND holiday_date::DATE = obs_time::DATE
