-- The chances of rain per city and day type in the uncleaned tables.
SELECT city, day_type,
       count(*) AS total_days,
       count(*) FILTER (rain > 0) AS rainy_days,
       round(1000 * rainy_days / total_days) / 10 AS pct_rainy,
       round(1000 * count(*) FILTER (rain > 5) / total_days) / 10 AS pct_heavy_rain
FROM raw_pairs
GROUP BY city, day_type
