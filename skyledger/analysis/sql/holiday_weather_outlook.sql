-- Each location's coming holidays with its past days at the same time of year.
WITH pairs AS (
    SELECT city, country_code, holiday.date_key, holiday_name, temperature_2m_max, precipitation_sum,
           abs(dayofyear(holiday.date_key) - dayofyear(past.date_key)) NOT BETWEEN 8 AND 357 AS is_near
    FROM (SELECT *, max(date_key) OVER (PARTITION BY city, country_code) AS last_date FROM weather_upsert) AS past
    JOIN named_holidays AS holiday USING (country_code)
    WHERE holiday.date_key > last_date
)
SELECT city, country_code, date_key, holiday_name,
       count(*) FILTER (is_near) AS sample_days,
       avg(temperature_2m_max) FILTER (is_near) AS avg_max_temp,
       avg(100 * (precipitation_sum > 0)::INT) FILTER (is_near) AS pct_rainy
FROM pairs
GROUP BY ALL
