-- How the weather fetch went for every configured city.
SELECT city_id, city,
       count(response.payload_id) AS responses,
       count(*) FILTER (response.outcome = 'failed') AS failed_responses,
       used.attempt AS used_attempt,
       coalesce(used.outcome, if(responses = 0, 'missing', 'failed')) AS outcome,
       if(used.outcome = 'loaded', used.days, 0)::INT AS delivered_days
FROM city_config
LEFT JOIN weather_responses AS response USING (city_id)
LEFT JOIN deciding_responses AS used USING (city_id)
GROUP BY city_id, city, used.attempt, used.outcome, used.days
