-- What an archive of the years before 2021 holds.
SELECT year(obs_time)::INT AS year,
       count(*) AS row_count,
       count(DISTINCT city) AS city_count,
       min(obs_time) AS first_time,
       max(obs_time) AS last_time,
       count(*) - count(temperature_2m_max + temperature_2m_min + precipitation_sum) AS rows_with_nulls
FROM bronze_weather
WHERE year(obs_time) < 2021
GROUP BY ALL
