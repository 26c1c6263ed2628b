-- Each city's chances of rain per day type, and a verdict on the difference.
SELECT city,
       avg(if(rain > 0, 100, 0)) FILTER (is_holiday) AS pct_rainy_holiday,
       avg(if(rain > 0, 100, 0)) FILTER (NOT is_holiday) AS pct_rainy_regular,
       avg(if(rain > 5, 100, 0)) FILTER (is_holiday) AS pct_heavy_holiday,
       avg(if(rain > 5, 100, 0)) FILTER (NOT is_holiday) AS pct_heavy_regular,
       CASE WHEN abs(pct_rainy_holiday - pct_rainy_regular)::DECIMAL(18, 10) < 3 THEN 'about the same'
            WHEN pct_rainy_holiday > pct_rainy_regular THEN 'rainier'
            ELSE 'less rainy' END AS verdict
FROM fact_days
GROUP BY city
