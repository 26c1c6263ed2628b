-- Each configured location's days of the window: held at the start, filled from the landed responses, or still missing.
WITH fetched AS (
    SELECT trim(city, ' ') AS city, upper(trim(country_code, ' ')) AS country_code, obs_time::DATE AS date_key,
           count(*) AS fetched_rows
    FROM ingest_weather_payloads
    GROUP BY 1, 2, 3
), held AS (
    SELECT DISTINCT city, country_code, date_key, true AS is_held FROM cleaned_deliveries
), wanted AS (
    SELECT DISTINCT city, country_code,
           unnest(generate_series(DATE '2019-02-28', DATE '2024-02-29', INTERVAL 1 DAY))::DATE AS date_key
    FROM configured_locations
)
SELECT city, country_code,
       count(is_held)::INT AS held_days,
       (count(fetched_rows) FILTER (is_held IS NULL))::INT AS filled_days,
       (count(*) FILTER (is_held IS NULL AND fetched_rows IS NULL))::INT AS missing_days,
       coalesce(sum(fetched_rows) FILTER (is_held IS NULL), 0)::BIGINT AS appended_rows,
       min(date_key) FILTER (is_held IS NULL AND fetched_rows IS NULL) AS first_missing
FROM wanted
LEFT JOIN held USING (city, country_code, date_key)
LEFT JOIN fetched USING (city, country_code, date_key)
GROUP BY ALL
