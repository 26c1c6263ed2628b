-- Temperatures and rainfall per year over all cities.
SELECT year,
       round(avg(high)::DECIMAL(18, 10), 2)::DOUBLE AS avg_max_temp,
       round(avg(low)::DECIMAL(18, 10), 2)::DOUBLE AS avg_min_temp,
       round(avg(rain)::DECIMAL(18, 10), 2)::DOUBLE AS avg_daily_precip,
       round(sum(rain), 1)::DOUBLE AS total_annual_precip
FROM fact_days
GROUP BY ALL
