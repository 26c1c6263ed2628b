-- The bronze rows that break a rule, with their reasons.
WITH measured AS (
    SELECT *,
           if(isfinite(temperature_2m_max), temperature_2m_max, NULL) AS high,
           if(isfinite(temperature_2m_min), temperature_2m_min, NULL) AS low,
           if(isfinite(precipitation_sum), precipitation_sum, NULL) AS rain
    FROM bronze_weather
)
SELECT obs_time, temperature_2m_max, temperature_2m_min, precipitation_sum, city, country_code, _batch_id,
       concat_ws(
           ',',
           if(obs_time IS NULL, 'no_time', NULL),
           if(city IS NULL, 'no_city', NULL),
           if(country_code IS NULL, 'no_country', NULL),
           if(high < low, 'inverted_range', NULL),
           if(rain < 0, 'negative_precipitation', NULL),
           if(abs(high) >= 999.995 OR abs(low) >= 999.995 OR rain >= 9999.995, 'overflow', NULL)
       ) AS reasons
FROM measured
WHERE reasons != ''
