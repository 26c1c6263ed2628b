-- The days and holidays at or beyond each location's 5th and 95th percentile of highs.
WITH limits AS (
    SELECT city, country_code, quantile_disc(high, 0.05) AS cold_limit, quantile_disc(high, 0.95) AS hot_limit
    FROM fact_days
    GROUP BY ALL
)
SELECT city, country_code,
       count(*) AS total_days,
       count(*) FILTER (is_holiday) AS holiday_days,
       cold_limit, hot_limit,
       count(*) FILTER (high <= cold_limit) AS cold_days,
       count(*) FILTER (high >= hot_limit) AS hot_days,
       count(*) FILTER (high <= cold_limit AND is_holiday) AS cold_holidays,
       count(*) FILTER (high >= hot_limit AND is_holiday) AS hot_holidays
FROM fact_days
JOIN limits USING (city, country_code)
WHERE high IS NOT NULL
GROUP BY ALL
