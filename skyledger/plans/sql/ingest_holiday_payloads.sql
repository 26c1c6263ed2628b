-- The bronze holidays of the default run.
SELECT TRY_CAST(regexp_extract(record ->> 'date', '^\d{4}-\d\d-\d\d$') AS TIMESTAMP) AS holiday_date,
       record ->> 'localName' AS local_name,
       record ->> 'name' AS holiday_name,
       record ->> 'countryCode' AS country_code,
       if(json_type(record, 'fixed') = 'BOOLEAN', (record ->> 'fixed') = 'true', NULL) AS is_fixed,
       if(json_type(record, 'global') = 'BOOLEAN', (record ->> 'global') = 'true', NULL) AS is_global,
       if(
           json_type(record, 'types') = 'ARRAY',
           coalesce(array_to_string(json_extract_string(record, '$.types[*]'), ','), ''),
           record ->> 'types'
       ) AS holiday_types,
       'holiday-calendar' AS _source_system,
       '20240307_040000' AS _batch_id,
       TIMESTAMP '2024-03-07 04:00:00' AS _ingested_at
FROM (SELECT unnest(records) AS record FROM fetched_calendars)
