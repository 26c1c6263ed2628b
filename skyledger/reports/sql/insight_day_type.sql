-- Average weather per day type over all cities.
SELECT keyed_day_type AS day_type,
       count(*) AS num_days,
       round(avg(high)::DECIMAL(18, 10), 2)::DOUBLE AS avg_max_temp_c,
       round(avg(low)::DECIMAL(18, 10), 2)::DOUBLE AS avg_min_temp_c,
       round(avg(rain)::DECIMAL(18, 10), 2)::DOUBLE AS avg_precipitation_mm,
       sum(rain)::DOUBLE AS total_precipitation_mm
FROM fact_days
GROUP BY keyed_day_type
