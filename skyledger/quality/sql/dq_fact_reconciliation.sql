-- The rows of each country at every stage.
WITH stages (country_code, stage) AS (
    SELECT upper(trim(country_code, ' ')), if(obs_time IS NULL OR city IS NULL, 'rejected', 'usable')
    FROM bronze_weather
    UNION ALL SELECT country_code, 'staged' FROM stg_weather
    UNION ALL SELECT country_code, 'silver' FROM silver_weather_holidays
    UNION ALL SELECT country_code, 'fact' FROM fact_daily_weather
)
SELECT country_code,
       count(*) FILTER (stage IN ('usable', 'rejected')) AS bronze_rows,
       count(*) FILTER (stage = 'rejected') AS rejected_rows,
       count(*) FILTER (stage = 'usable') - count(*) FILTER (stage = 'staged') AS merged_rows,
       count(*) FILTER (stage = 'staged') AS staged_rows,
       count(*) FILTER (stage = 'silver') AS silver_rows,
       count(*) FILTER (stage = 'fact') AS fact_rows,
       fact_rows = staged_rows AS is_balanced
FROM stages
GROUP BY country_code
