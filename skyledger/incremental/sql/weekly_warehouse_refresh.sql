-- The fact rows of the winning readings: those of stored days first, then the new ones in order of arrival.
WITH arrivals AS (
    SELECT date_key, city, country_code, bool_and(is_update) AS is_new, min(_ingested_at) AS arrived_at
    FROM cleaned_deliveries
    GROUP BY ALL
), tagged AS (
    SELECT reading.*, is_new, arrived_at,
           entry.holiday_name IS NOT NULL AS is_holiday, coalesce(entry.holiday_name, 'Not a Holiday') AS holiday_name
    FROM weather_upsert AS reading
    JOIN arrivals USING (date_key, city, country_code)
    LEFT JOIN stg_holidays AS entry USING (date_key, country_code)
)
SELECT row_number() OVER (
           ORDER BY is_new, IF(is_new, arrived_at, NULL),
                    date_key, city, country_code, holiday_name, is_holiday, holiday_id
       ) AS fact_id,
       date_key, location_id, coalesce(holiday_id, 0) AS holiday_id, city, country_code,
       temperature_2m_max, temperature_2m_min, precipitation_sum, is_holiday, holiday_name,
       isodow(date_key) > 5 AS is_weekend, year(date_key)::INT AS year, month(date_key)::INT AS month, is_new
FROM tagged
JOIN (SELECT location_id, city_name AS city, country_code FROM dim_location_merge) USING (city, country_code)
LEFT JOIN dim_holiday USING (holiday_name, country_code)
