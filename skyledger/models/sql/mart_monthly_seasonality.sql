-- Average weather per location, calendar month and day type.
SELECT month, strftime(date_key, '%m-%b') AS month_name, city, country_code, day_type,
       round(avg(high)::DECIMAL(18, 10), 1)::DOUBLE AS avg_max_temp,
       round(avg(low)::DECIMAL(18, 10), 1)::DOUBLE AS avg_min_temp,
       round(avg(rain)::DECIMAL(18, 10), 1)::DOUBLE AS avg_precip
FROM fact_days
GROUP BY ALL
