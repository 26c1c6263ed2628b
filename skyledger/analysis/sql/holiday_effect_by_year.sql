-- Each location's holiday gaps per year, and their change from the year before.
WITH years AS (
    SELECT city, country_code, year,
           count(*) FILTER (is_holiday) AS holiday_days,
           count(*) FILTER (NOT is_holiday) AS regular_days,
           avg(high) FILTER (is_holiday) - avg(high) FILTER (NOT is_holiday) AS temp_diff,
           avg(rain) FILTER (is_holiday) - avg(rain) FILTER (NOT is_holiday) AS precip_diff
    FROM fact_days
    GROUP BY ALL
)
SELECT years.*,
       years.temp_diff - previous.temp_diff AS temp_diff_change,
       years.precip_diff - previous.precip_diff AS precip_diff_change
FROM years
LEFT JOIN (SELECT * REPLACE (year + 1 AS year) FROM years) AS previous USING (city, country_code, year)
