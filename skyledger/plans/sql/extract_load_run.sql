-- The four tables after the default run.
SELECT unnest(['bronze.weather', 'raw.weather']) AS table_name, bool_or(replaced) IS TRUE AS replaced,
       count(*) AS row_count, min(obs_time)::DATE AS first_date, max(obs_time)::DATE AS last_date,
       max(_batch_id) AS batch_id
FROM loaded_weather
UNION ALL
SELECT unnest(['bronze.holidays', 'raw.holidays']), bool_or(replaced) IS TRUE,
       count(*), min(holiday_date)::DATE, max(holiday_date)::DATE, max(_batch_id)
FROM loaded_holidays
