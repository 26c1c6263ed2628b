-- Each city's holidays ranked by warmth. Whole hundredths keep equal means equal.
WITH holidays AS (
    SELECT city, holiday_name, count(*) AS occurrences,
           avg((high * 100)::DOUBLE) / 100 AS avg_max, avg(low) AS avg_min, avg(rain) AS avg_precip,
           max(high) AS hottest, min(low) AS coldest
    FROM fact_days
    WHERE is_holiday
    GROUP BY ALL
)
SELECT *,
       row_number() OVER (PARTITION BY city ORDER BY avg_max DESC, holiday_name)::INT AS place,
       place = 1 AND avg_max IS NOT NULL AS is_best,
       place = count(avg_max) OVER (PARTITION BY city) AS is_coldest
FROM holidays
