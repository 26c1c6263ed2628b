-- The observed days with their calendar attributes.
SELECT date_key,
       year(date_key)::INT AS year,
       month(date_key)::INT AS month,
       day(date_key)::INT AS day,
       isodow(date_key)::INT AS day_of_week,
       dayname(date_key) AS day_name,
       isodow(date_key) > 5 AS is_weekend,
       ['Winter', 'Spring', 'Summer', 'Autumn'][month(date_key) % 12 // 3 + 1] AS season_temperate
FROM stg_weather
GROUP BY date_key
