-- Each cleaned calendar row once.
SELECT DISTINCT
       holiday_date::DATE AS date_key,
       trim(entry.holiday_name, ' ') AS holiday_name,
       trim(coalesce(entry.local_name, entry.holiday_name), ' ') AS local_name,
       upper(trim(entry.country_code, ' ')) AS country_code,
       is_global,
       coalesce(holiday_types, 'Public') AS holiday_type,
       _source_system, _batch_id, _ingested_at
FROM bronze_holidays AS entry
WHERE holiday_date IS NOT NULL AND entry.country_code IS NOT NULL
