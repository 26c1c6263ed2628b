-- Typical uncleaned weather and records per city and holiday.
SELECT city, holiday_name,
       count(*) AS occurrences,
       round(avg(high)::DECIMAL(28, 9), 1)::DOUBLE AS avg_max_temp,
       round(avg(low)::DECIMAL(28, 9), 1)::DOUBLE AS avg_min_temp,
       round(avg(rain)::DECIMAL(28, 9), 1)::DOUBLE AS avg_precip,
       round(max(high), 1)::DOUBLE AS record_high,
       round(min(low), 1)::DOUBLE AS record_low
FROM raw_pairs
WHERE day_type = 'Holiday'
GROUP BY ALL
