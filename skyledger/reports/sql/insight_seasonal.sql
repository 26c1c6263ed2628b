-- Holidays beside regular days in each calendar month that has a holiday.
SELECT month,
       round(avg(high) FILTER (holiday_id != 0)::DECIMAL(18, 10), 1)::DOUBLE AS holiday_avg_max_temp,
       round(avg(high) FILTER (holiday_id = 0)::DECIMAL(18, 10), 1)::DOUBLE AS regular_avg_max_temp,
       round(avg(rain) FILTER (holiday_id != 0)::DECIMAL(18, 10), 1)::DOUBLE AS holiday_avg_precip,
       round(avg(rain) FILTER (holiday_id = 0)::DECIMAL(18, 10), 1)::DOUBLE AS regular_avg_precip
FROM fact_days
GROUP BY month
HAVING max(holiday_id) > 0
