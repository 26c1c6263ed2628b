-- The winning reading of each location and day.
SELECT * EXCLUDE (is_valid_temp_range, _source_system, is_update)
FROM cleaned_deliveries
QUALIFY 1 = row_number() OVER (
    PARTITION BY date_key, city, country_code
    ORDER BY _ingested_at DESC, _batch_id DESC, temperature_2m_max DESC, temperature_2m_min DESC, precipitation_sum DESC
)
