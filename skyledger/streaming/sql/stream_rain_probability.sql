-- The chances of rain per country and day type, counting each day's winning reading once.
SELECT country_code, if(is_holiday, 'Holiday', 'Regular Day') AS day_type,
       count(*) AS total_days,
       count(*) FILTER (precipitation_sum > 0) AS rainy_days,
       count(*) FILTER (precipitation_sum > 5) AS heavy_rain_days,
       round(1000 * rainy_days / total_days) / 10 AS pct_rainy
FROM located_updates
LEFT JOIN (SELECT DISTINCT country_code, date_key, true AS is_holiday FROM named_holidays)
     USING (country_code, date_key)
WHERE is_winner
GROUP BY country_code, is_holiday
