-- The failures of the 27 declared tests. Each row of `counts` holds one figure per tested column.
WITH counts (model, test_name, failures) AS (
    SELECT 'stg_weather', 'not_null', to_json(nulls)
    FROM (SELECT count(*) - count(COLUMNS(['date_key', 'city', 'country_code'])) FROM stg_weather) AS nulls
    UNION ALL
    SELECT 'stg_holidays', 'not_null', to_json(nulls)
    FROM (SELECT count(*) - count(COLUMNS(['date_key', 'holiday_name', 'country_code'])) FROM stg_holidays) AS nulls
    UNION ALL
    SELECT 'silver_weather_holidays', 'not_null', to_json(nulls)
    FROM (SELECT count(*) - count(COLUMNS(['date_key', 'city', 'is_holiday'])) FROM silver_weather_holidays) AS nulls
    UNION ALL
    SELECT 'dim_date', 'not_null', to_json({date_key: count(*) - count(date_key)}) FROM dim_date
    UNION ALL
    SELECT 'dim_location', 'not_null', to_json(nulls)
    FROM (SELECT count(*) - count(COLUMNS(['location_id', 'city_name'])) FROM dim_location) AS nulls
    UNION ALL
    SELECT 'dim_holiday', 'not_null', to_json({holiday_id: count(*) - count(holiday_id)}) FROM dim_holiday
    UNION ALL
    SELECT 'fact_daily_weather', 'not_null', to_json(nulls)
    FROM (SELECT count(*) - count(COLUMNS('_id$|^date_key$')) FROM fact_daily_weather) AS nulls
    UNION ALL
    SELECT 'mart_weather_summary', 'not_null', to_json(nulls)
    FROM (SELECT count(*) - count(COLUMNS(['city', 'day_type'])) FROM mart_weather_summary) AS nulls
    UNION ALL
    SELECT 'mart_per_holiday', 'not_null', to_json({holiday_name: count(*) - count(holiday_name)}) FROM mart_per_holiday
    UNION ALL
    SELECT 'dim_date', 'unique', to_json({date_key: count(date_key)})
    FROM (SELECT date_key FROM dim_date GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'dim_location', 'unique', to_json({location_id: count(location_id)})
    FROM (SELECT location_id FROM dim_location GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'dim_holiday', 'unique', to_json({holiday_id: count(holiday_id)})
    FROM (SELECT holiday_id FROM dim_holiday GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'fact_daily_weather', 'unique', to_json({fact_id: count(fact_id)})
    FROM (SELECT fact_id FROM fact_daily_weather GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'fact_daily_weather', 'relationships',
           to_json({
               date_key: count(*) FILTER (date_key NOT IN (SELECT date_key FROM dim_date)),
               location_id: count(*) FILTER (location_id NOT IN (SELECT location_id FROM dim_location)),
               holiday_id: count(*) FILTER (holiday_id NOT IN (SELECT holiday_id FROM dim_holiday))
           })
    FROM fact_daily_weather
), tests AS (
    SELECT model, unnest(json_keys(failures)) AS column_name, test_name, unnest(failures ->> '$.*')::BIGINT AS failures
    FROM counts
)
SELECT *, failures = 0 AS passed FROM tests
