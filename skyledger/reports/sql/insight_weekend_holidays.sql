-- Holidays on weekends beside those on weekdays.
SELECT if(is_weekend, 'Weekend Holiday', 'Weekday Holiday') AS holiday_timing,
       count(*) AS num_days,
       round(avg(high)::DECIMAL(18, 10), 1)::DOUBLE AS avg_max_temp,
       round(avg(rain)::DECIMAL(18, 10), 1)::DOUBLE AS avg_precip_mm
FROM fact_days
WHERE holiday_id != 0
GROUP BY ALL
