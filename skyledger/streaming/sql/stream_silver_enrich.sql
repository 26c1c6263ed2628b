-- Each cleaned update once per calendar row of its country and day.
SELECT date_key, city, country_code, temperature_2m_max, temperature_2m_min, precipitation_sum, is_valid_temp_range,
       isodow(date_key) > 5 AS is_weekend,
       entry.holiday_name IS NOT NULL AS is_holiday,
       coalesce(entry.holiday_name, 'Not a Holiday') AS holiday_name,
       delivered._batch_id, delivered._ingested_at
FROM (SELECT DISTINCT * FROM cleaned_deliveries WHERE is_update) AS delivered
LEFT JOIN stg_holidays AS entry USING (date_key, country_code)
