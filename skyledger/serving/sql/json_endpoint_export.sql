-- The size of each endpoint's records.
SELECT 'summary' AS endpoint, count(*) AS record_count, count(DISTINCT city) AS city_count,
       count(*) - count(city) AS null_city_records
FROM raw_summary
UNION ALL SELECT 'per_holiday', count(*), count(DISTINCT city), count(*) - count(city) FROM raw_per_holiday
UNION ALL SELECT 'yearly', count(*), count(DISTINCT city), count(*) - count(city) FROM raw_yearly
UNION ALL SELECT 'monthly', count(*), count(DISTINCT city), count(*) - count(city) FROM raw_monthly
UNION ALL SELECT 'rain_probability', count(*), count(DISTINCT city), count(*) - count(city) FROM raw_rain_probability
UNION ALL SELECT 'wettest_holidays', count(*), count(DISTINCT city), count(*) - count(city) FROM raw_wettest_holidays
UNION ALL SELECT 'timeline', count(*), count(DISTINCT city), count(*) - count(city) FROM raw_timeline
