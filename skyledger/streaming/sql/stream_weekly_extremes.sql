-- Coverage and extreme readings per country and week.
SELECT country_code, date_trunc('week', date_key)::DATE AS week_start,
       count(*) FILTER (is_winner) AS city_days,
       max(temperature_2m_max) AS highest_temp,
       min(temperature_2m_min) AS lowest_temp,
       max(precipitation_sum) AS peak_precipitation
FROM located_updates
GROUP BY ALL
