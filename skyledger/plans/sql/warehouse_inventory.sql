-- The objects of the four layers with their rows.
WITH objects AS (
    SELECT layer, model AS object_name, row_count FROM warehouse_build
    UNION ALL SELECT unnest(['bronze', 'raw']), 'weather', count(*) FROM bronze_weather
    UNION ALL SELECT unnest(['bronze', 'raw']), 'holidays', count(*) FROM bronze_holidays
)
SELECT *, count(*) OVER (PARTITION BY layer)::INT AS layer_objects FROM objects
