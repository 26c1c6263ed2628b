-- The chances of rain per location and day type.
SELECT city, country_code, day_type,
       count(*)::INT AS total_days,
       count(*) FILTER (rain > 0)::INT AS rainy_days,
       count(*) FILTER (rain > 5)::INT AS heavy_rain_days,
       round(rainy_days::DOUBLE * 1000 / total_days) / 10 AS pct_rainy,
       round(heavy_rain_days::DOUBLE * 1000 / total_days) / 10 AS pct_heavy_rain
FROM fact_days
GROUP BY city, country_code, day_type
