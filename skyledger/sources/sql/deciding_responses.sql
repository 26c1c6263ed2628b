-- Each city's earliest response that did not fail.
SELECT payload_id, city_id, attempt, outcome, len(lists[1]) AS days
FROM weather_responses
WHERE outcome != 'failed'
QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY attempt, payload_id) = 1
