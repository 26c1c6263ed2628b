-- Every loaded row by table, year and what the default run's horizon does with it.
WITH weather AS (
    SELECT obs_time::DATE AS day FROM bronze_weather UNION ALL SELECT obs_time::DATE FROM weather_updates
), judged AS (
    SELECT 'weather' AS table_name, day, day BETWEEN '2019-02-28' AND '2024-02-29' AS is_kept FROM weather
    UNION ALL
    SELECT 'holidays', holiday_date::DATE, year(holiday_date) BETWEEN 2019 AND 2024 FROM bronze_holidays
)
SELECT table_name, year(day)::INT AS year,
       CASE is_kept WHEN true THEN 'kept' WHEN false THEN 'purged' ELSE 'undated' END AS outcome,
       count(*) AS row_count, min(day) AS first_date, max(day) AS last_date
FROM judged
GROUP BY ALL
