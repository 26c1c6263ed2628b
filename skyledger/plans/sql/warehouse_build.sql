-- The size of each of the thirteen models.
WITH sizes (model, row_count, city_count) AS (
    SELECT 'stg_weather', count(*), count(DISTINCT city) FROM stg_weather
    UNION ALL SELECT 'stg_holidays', count(*), NULL FROM stg_holidays
    UNION ALL SELECT 'silver_weather_holidays', count(*), count(DISTINCT city) FROM silver_weather_holidays
    UNION ALL SELECT 'dim_date', count(*), NULL FROM dim_date
    UNION ALL SELECT 'dim_location', count(*), count(DISTINCT city_name) FROM dim_location
    UNION ALL SELECT 'dim_holiday', count(*), NULL FROM dim_holiday
    UNION ALL SELECT 'fact_daily_weather', count(*), count(DISTINCT city) FROM fact_daily_weather
    UNION ALL SELECT 'mart_weather_summary', count(*), count(DISTINCT city) FROM mart_weather_summary
    UNION ALL SELECT 'mart_per_holiday', count(*), count(DISTINCT city) FROM mart_per_holiday
    UNION ALL SELECT 'mart_yearly_climate_trends', count(*), count(DISTINCT city) FROM mart_yearly_climate_trends
    UNION ALL SELECT 'mart_monthly_seasonality', count(*), count(DISTINCT city) FROM mart_monthly_seasonality
    UNION ALL SELECT 'mart_rain_probability', count(*), count(DISTINCT city) FROM mart_rain_probability
    UNION ALL SELECT 'mart_extreme_weather_events', count(*), count(DISTINCT city) FROM mart_extreme_weather_events
)
SELECT model,
       if(regexp_matches(model, '^(stg|silver)_'), 'silver', 'gold') AS layer,
       if(starts_with(model, 'stg_'), 'view', 'table') AS materialization,
       row_count, city_count
FROM sizes
