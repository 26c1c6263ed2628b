-- Welch's t test of each location's gap in highs.
SELECT city, country_code,
       count(high) FILTER (is_holiday) AS holiday_days,
       count(high) FILTER (NOT is_holiday) AS regular_days,
       avg(high) FILTER (is_holiday) - avg(high) FILTER (NOT is_holiday) AS temp_diff,
       sqrt(
           var_samp(high) FILTER (is_holiday) / holiday_days + var_samp(high) FILTER (NOT is_holiday) / regular_days
       ) AS std_error,
       temp_diff / nullif(std_error, 0) AS t_value,
       (abs(t_value) >= 1.96) IS TRUE AS is_significant
FROM fact_days
GROUP BY city, country_code
HAVING holiday_days >= 2 AND regular_days >= 2
