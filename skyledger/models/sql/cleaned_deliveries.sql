-- The loaded and the newly delivered weather, cleaned alike. Repeats are left in.
WITH delivered AS (
    SELECT *, false AS is_update FROM bronze_weather
    UNION ALL
    SELECT *, true FROM weather_updates
), measured AS (
    SELECT *,
           if(isfinite(temperature_2m_max), temperature_2m_max, NULL) AS high,
           if(isfinite(temperature_2m_min), temperature_2m_min, NULL) AS low,
           if(isfinite(precipitation_sum), greatest(precipitation_sum, 0), NULL) AS rain
    FROM delivered
    WHERE obs_time IS NOT NULL AND city IS NOT NULL
)
SELECT obs_time::DATE AS date_key,
       trim(city, ' ') AS city,
       upper(trim(country_code, ' ')) AS country_code,
       TRY_CAST(round(high * 100) / 100 AS DECIMAL(5, 2)) AS temperature_2m_max,
       TRY_CAST(round(low * 100) / 100 AS DECIMAL(5, 2)) AS temperature_2m_min,
       TRY_CAST(round(rain * 100) / 100 AS DECIMAL(6, 2)) AS precipitation_sum,
       (high >= low) IS TRUE AS is_valid_temp_range,
       _source_system, _batch_id, _ingested_at, is_update
FROM measured
