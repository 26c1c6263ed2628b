-- Every staged observation, once per calendar row of its country and day.
SELECT observed.* EXCLUDE (_source_system, _batch_id, _ingested_at),
       year, month, day, day_of_week, is_weekend,
       entry.holiday_name IS NOT NULL AS is_holiday,
       coalesce(entry.holiday_name, 'Not a Holiday') AS holiday_name,
       local_name, holiday_type,
       is_global IS TRUE AS is_global_holiday,
       observed._batch_id, observed._ingested_at
FROM stg_weather AS observed
JOIN dim_date USING (date_key)
LEFT JOIN stg_holidays AS entry USING (date_key, country_code)
