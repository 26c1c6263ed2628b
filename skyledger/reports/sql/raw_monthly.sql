-- Average uncleaned weather per city, calendar month and day type.
SELECT city, month(obs_time)::INT AS month, day_type,
       round(avg(high)::DECIMAL(28, 9), 1)::DOUBLE AS avg_max_temp,
       round(avg(rain)::DECIMAL(28, 9), 1)::DOUBLE AS avg_precip
FROM raw_pairs
GROUP BY ALL
