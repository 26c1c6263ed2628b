-- Per location, the days whose sets of readings differ between the stored and the fetched weather.
WITH readings AS (
    SELECT city, country_code, date_key, [temperature_2m_max, temperature_2m_min, precipitation_sum] AS reading,
           false AS is_new
    FROM stg_weather
    UNION
    SELECT trim(city, ' '), upper(trim(country_code, ' ')), obs_time::DATE,
           [TRY_CAST(round(temperature_2m_max * 100) / 100 AS DECIMAL(5, 2)),
            TRY_CAST(round(temperature_2m_min * 100) / 100 AS DECIMAL(5, 2)),
            TRY_CAST(round(if(precipitation_sum < 0, 0, precipitation_sum) * 100) / 100 AS DECIMAL(6, 2))],
           true
    FROM ingest_weather_payloads
), days AS (
    SELECT city, country_code,
           list(reading::VARCHAR ORDER BY reading) FILTER (NOT is_new) AS stored,
           list(reading::VARCHAR ORDER BY reading) FILTER (is_new) AS fetched
    FROM readings
    WHERE country_code IS NOT NULL AND date_key IS NOT NULL
    GROUP BY city, country_code, date_key
)
SELECT city, country_code,
       count(*) FILTER (stored IS NULL) AS days_added,
       count(*) FILTER (fetched IS NULL) AS days_dropped,
       count(*) FILTER (stored != fetched) AS days_revised,
       count(*) FILTER (stored = fetched) AS days_same
FROM days
GROUP BY ALL
