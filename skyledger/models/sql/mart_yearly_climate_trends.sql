-- Temperatures and total rainfall per location and year.
SELECT year, city, country_code,
       round(avg(high)::DECIMAL(18, 10), 2)::DOUBLE AS avg_max_temp,
       round(avg(low)::DECIMAL(18, 10), 2)::DOUBLE AS avg_min_temp,
       round(sum(rain), 1)::DOUBLE AS total_precipitation,
       count(*)::INT AS days_recorded
FROM fact_days
GROUP BY ALL
