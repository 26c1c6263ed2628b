-- The five wettest and the five hottest rain-free holiday observations.
WITH candidates AS (
    SELECT *, 'wettest' AS list_name, rain AS score FROM keyed_holidays
    UNION ALL
    SELECT *, 'driest', high FROM keyed_holidays WHERE rain = 0
)
SELECT list_name,
       row_number() OVER (PARTITION BY list_name ORDER BY score DESC, date_key, city, holiday_name, high)::INT AS place,
       date_key, city, holiday_name, precipitation_sum, temperature_2m_max
FROM candidates
QUALIFY place <= 5
