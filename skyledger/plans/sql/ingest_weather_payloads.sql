-- The bronze weather of the default run.
SELECT obs_time, temperature_2m_max, temperature_2m_min, precipitation_sum, city, country_code,
       'weather-archive' AS _source_system,
       '20240307_040000' AS _batch_id,
       TIMESTAMP '2024-03-07 04:00:00' AS _ingested_at
FROM response_days
JOIN deciding_responses USING (payload_id)
JOIN city_config USING (city_id)
WHERE obs_time IS NULL OR obs_time BETWEEN '2019-02-28' AND '2024-02-29'
