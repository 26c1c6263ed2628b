-- Typical weather and records per holiday name over all cities.
SELECT holiday_name,
       count(*) AS occurrences,
       round(avg(high)::DECIMAL(18, 10), 1)::DOUBLE AS avg_max_temp,
       round(avg(low)::DECIMAL(18, 10), 1)::DOUBLE AS avg_min_temp,
       round(avg(rain)::DECIMAL(18, 10), 1)::DOUBLE AS avg_precip_mm,
       round(max(high), 1)::DOUBLE AS hottest_ever,
       round(min(low), 1)::DOUBLE AS coldest_ever
FROM keyed_holidays
GROUP BY ALL
