-- The location-days that are staged more than once.
SELECT date_key, city, country_code,
       count(*) AS row_count,
       count(DISTINCT _batch_id) AS batch_count,
       count(DISTINCT (temperature_2m_max, temperature_2m_min, precipitation_sum)) AS reading_count,
       reading_count > 1 AS is_conflict
FROM stg_weather
WHERE country_code IS NOT NULL
GROUP BY date_key, city, country_code
HAVING row_count > 1
