-- Uncleaned temperatures and total rainfall per city and year.
SELECT city, year(obs_time)::INT AS year,
       round(avg(high)::DECIMAL(28, 9), 2)::DOUBLE AS avg_max_temp,
       round(avg(low)::DECIMAL(28, 9), 2)::DOUBLE AS avg_min_temp,
       round(sum(rain), 1)::DOUBLE AS total_precipitation,
       count(*) AS days_recorded
FROM raw_readings
GROUP BY ALL
