-- Each location's holiday gap per measure, plain and against the regular days of the same month.
WITH readings AS (
    SELECT city, country_code, month, is_holiday,
           unnest(['temperature_2m_max', 'precipitation_sum']) AS measure, unnest([high, rain]) AS value
    FROM fact_days
), compared AS (
    SELECT *, avg(value) FILTER (NOT is_holiday) OVER (PARTITION BY city, country_code, measure, month) AS baseline
    FROM readings
)
SELECT city, country_code, measure,
       count(value - baseline) FILTER (is_holiday) AS compared_days,
       avg(value) FILTER (is_holiday) - avg(value) FILTER (NOT is_holiday) AS plain_diff,
       avg(value - baseline) FILTER (is_holiday) AS adjusted_diff
FROM compared
GROUP BY ALL
