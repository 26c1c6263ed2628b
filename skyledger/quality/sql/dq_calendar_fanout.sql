-- The days of a country that have more rows in the fact table than staged observations.
WITH staged AS (
    SELECT country_code, date_key, count(*) AS staged_rows FROM stg_weather GROUP BY ALL
), silver AS (
    SELECT country_code, date_key, count(*) AS silver_rows FROM silver_weather_holidays GROUP BY ALL
), fact AS (
    SELECT country_code, date_key, count(DISTINCT holiday_name) FILTER (is_holiday) AS holidays, count(*) AS fact_rows
    FROM fact_daily_weather
    GROUP BY ALL
)
SELECT country_code, date_key, holidays, staged_rows, silver_rows, fact_rows
FROM staged
JOIN silver USING (country_code, date_key)
JOIN fact USING (country_code, date_key)
WHERE fact_rows > staged_rows
