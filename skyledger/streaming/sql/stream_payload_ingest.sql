-- What becomes of every weather response.
WITH judged AS (
    SELECT payload_id, city_id, if(city IS NULL, 'unknown_city', outcome) AS outcome
    FROM weather_responses
    LEFT JOIN city_config USING (city_id)
)
SELECT judged.*,
       count(stored.payload_id) AS stored_rows,
       count(*) FILTER (precipitation_sum > 0) AS rainy_rows,
       min(obs_time)::DATE AS first_date,
       max(obs_time)::DATE AS last_date
FROM judged
LEFT JOIN (SELECT *, 'loaded' AS outcome FROM response_days) AS stored USING (payload_id, outcome)
GROUP BY ALL
