-- The winning reading of each location's most recent day.
SELECT city, country_code, date_key, temperature_2m_max, temperature_2m_min, precipitation_sum, _ingested_at
FROM located_updates
WHERE is_winner
QUALIFY date_key = max(date_key) OVER (PARTITION BY city, country_code)
