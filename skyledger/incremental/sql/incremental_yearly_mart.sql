-- A full rebuild of the yearly mart, with the groups that the updates fall in marked.
WITH updated AS (
    SELECT DISTINCT year(date_key) AS year, city, country_code, is_update FROM cleaned_deliveries WHERE is_update
)
SELECT year::INT AS year, city, country_code,
       round(avg(temperature_2m_max)::DECIMAL(18, 10), 2)::DOUBLE AS avg_max_temp,
       round(avg(temperature_2m_min)::DECIMAL(18, 10), 2)::DOUBLE AS avg_min_temp,
       round(sum(precipitation_sum), 1)::DOUBLE AS total_precipitation,
       count(*)::INT AS days_recorded,
       is_update IS TRUE AS touched
FROM (SELECT *, year(date_key) AS year FROM weather_upsert WHERE country_code IS NOT NULL)
LEFT JOIN updated USING (year, city, country_code)
GROUP BY ALL
