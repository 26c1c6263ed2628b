-- Average weather per location and day type.
SELECT city, country_code, day_type,
       count(*)::INT AS num_days,
       round(avg(high)::DECIMAL(18, 10), 2)::DOUBLE AS avg_max_temp,
       round(avg(low)::DECIMAL(18, 10), 2)::DOUBLE AS avg_min_temp,
       round(avg(rain)::DECIMAL(18, 10), 2)::DOUBLE AS avg_precipitation,
       sum(rain)::DOUBLE AS total_precipitation
FROM fact_days
GROUP BY ALL
