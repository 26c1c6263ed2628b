-- The nulls per table, batch and column.
WITH counts AS (
    SELECT 'bronze_weather' AS table_name, _batch_id AS batch_id, count(*) AS row_count, count(COLUMNS(*))
    FROM bronze_weather GROUP BY _batch_id
    UNION ALL BY NAME
    SELECT 'weather_updates' AS table_name, _batch_id AS batch_id, count(*) AS row_count, count(COLUMNS(*))
    FROM weather_updates GROUP BY _batch_id
    UNION ALL BY NAME
    SELECT 'bronze_holidays' AS table_name, _batch_id AS batch_id, count(*) AS row_count, count(COLUMNS(*))
    FROM bronze_holidays GROUP BY _batch_id
)
SELECT table_name, batch_id, column_name, row_count, row_count - filled AS null_count, filled = row_count AS passed
FROM counts UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, batch_id, row_count))))
