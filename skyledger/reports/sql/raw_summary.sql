-- Average uncleaned weather per city and day type.
SELECT city, day_type,
       count(*) AS num_days,
       round(avg(high)::DECIMAL(28, 9), 2)::DOUBLE AS avg_max_temp,
       round(avg(low)::DECIMAL(28, 9), 2)::DOUBLE AS avg_min_temp,
       round(avg(rain)::DECIMAL(28, 9), 2)::DOUBLE AS avg_precipitation,
       round(sum(rain), 2)::DOUBLE AS total_precipitation
FROM raw_pairs
GROUP BY ALL
