-- Each city's means per day type and their differences. Whole hundredths keep equal means equal.
SELECT city,
       count(*) AS total_days,
       count(*) FILTER (is_holiday) AS holiday_days,
       total_days - holiday_days AS regular_days,
       total_days / 365.25 AS years_covered,
       avg((high * 100)::DOUBLE) FILTER (is_holiday) / 100 AS avg_max_holiday,
       avg((high * 100)::DOUBLE) FILTER (NOT is_holiday) / 100 AS avg_max_regular,
       avg((low * 100)::DOUBLE) FILTER (is_holiday) / 100 AS avg_min_holiday,
       avg((low * 100)::DOUBLE) FILTER (NOT is_holiday) / 100 AS avg_min_regular,
       avg((rain * 100)::DOUBLE) FILTER (is_holiday) / 100 AS avg_precip_holiday,
       avg((rain * 100)::DOUBLE) FILTER (NOT is_holiday) / 100 AS avg_precip_regular,
       avg_max_holiday - avg_max_regular AS temp_diff,
       avg_precip_holiday - avg_precip_regular AS precip_diff,
       if(temp_diff > 0, 'warmer', 'cooler') AS temp_label,
       if(precip_diff > 0, 'wetter', 'drier') AS precip_label
FROM fact_days
GROUP BY city
