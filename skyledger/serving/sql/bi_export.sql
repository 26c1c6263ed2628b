-- The size of each exported table.
SELECT 'weather' AS table_name, count(*) AS row_count, count(DISTINCT city) AS city_count FROM bronze_weather
UNION ALL SELECT 'holidays', count(*), NULL FROM bronze_holidays
UNION ALL SELECT 'fact_weather_holiday', count(*), count(DISTINCT city) FROM export_flat_fact
UNION ALL SELECT 'summary_holiday_vs_regular', count(*), count(DISTINCT city) FROM raw_summary
UNION ALL SELECT 'per_holiday_weather', count(*), count(DISTINCT city) FROM raw_per_holiday
UNION ALL SELECT 'yearly_trend', count(*), count(DISTINCT city) FROM raw_yearly
