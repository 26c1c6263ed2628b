-- Typical weather and records per location and holiday.
SELECT city, country_code, holiday_name,
       count(*)::INT AS occurrences,
       round(avg(high)::DECIMAL(18, 10), 1)::DOUBLE AS avg_max_temp,
       round(avg(low)::DECIMAL(18, 10), 1)::DOUBLE AS avg_min_temp,
       round(avg(rain)::DECIMAL(18, 10), 1)::DOUBLE AS avg_precip,
       round(max(high), 1)::DOUBLE AS record_high,
       round(min(low), 1)::DOUBLE AS record_low
FROM fact_days
WHERE is_holiday
GROUP BY ALL
