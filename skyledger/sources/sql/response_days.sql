-- One row per list position of every loaded weather response.
WITH positions AS (
    SELECT payload_id, unnest(lists[1]) AS day, unnest(lists[2]) AS high, unnest(lists[3]) AS low,
           unnest(lists[4]) AS rain
    FROM weather_responses
    WHERE outcome = 'loaded'
)
SELECT payload_id,
       TRY_CAST(regexp_extract(day ->> '$', '^\d{4}-\d\d-\d\d$') AS TIMESTAMP) AS obs_time,
       TRY_CAST(high::VARCHAR AS DOUBLE) AS temperature_2m_max,
       TRY_CAST(low::VARCHAR AS DOUBLE) AS temperature_2m_min,
       TRY_CAST(rain::VARCHAR AS DOUBLE) AS precipitation_sum
FROM positions
