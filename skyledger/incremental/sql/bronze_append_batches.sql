-- The batches of the bronze table once the missing ones are appended.
WITH stored AS (
    SELECT *, false AS appended FROM bronze_weather
    UNION ALL
    SELECT *, true FROM weather_updates ANTI JOIN bronze_weather USING (_batch_id)
)
SELECT _batch_id AS batch_id, appended,
       count(*) AS row_count,
       min(obs_time)::DATE AS first_date,
       max(obs_time)::DATE AS last_date,
       count(*) FILTER (_ingested_at::DATE - obs_time::DATE > 13) AS old_rows
FROM stored
GROUP BY ALL
