-- The chances of rain per day type over all cities.
SELECT keyed_day_type AS day_type,
       count(*) AS total_days,
       count(*) FILTER (rain > 0) AS rainy_days,
       round(1000 * rainy_days / total_days) / 10 AS pct_rainy,
       count(*) FILTER (rain > 5) AS heavy_rain_days,
       round(1000 * heavy_rain_days / total_days) / 10 AS pct_heavy_rain
FROM fact_days
GROUP BY keyed_day_type
