-- Each location's holidays under the stored calendar and under the one amended by the landed responses.
WITH fetched AS (
    SELECT DISTINCT holiday_date::DATE AS date_key, upper(trim(entry.country_code, ' ')) AS country_code,
           trim(entry.holiday_name, ' ') AS holiday_name,
           trim(coalesce(entry.local_name, entry.holiday_name), ' ') AS local_name,
           is_global, coalesce(holiday_types, 'Public') AS holiday_type
    FROM ingest_holiday_payloads AS entry
), answered AS (
    SELECT country_code AS country, year(date_key) AS answered_year FROM fetched WHERE holiday_name IS NOT NULL
), amended AS (
    SELECT * FROM fetched SEMI JOIN answered ON country = country_code AND answered_year = year(date_key)
    UNION ALL BY NAME
    SELECT * FROM stg_holidays ANTI JOIN answered ON country = country_code AND answered_year = year(date_key)
), variants AS (
    SELECT DISTINCT country_code, holiday_name, local_name, is_global, holiday_type FROM amended
    UNION ALL
    VALUES ('ALL', 'No Holiday', 'No Holiday', true, 'None')
), restated AS (
    SELECT city, country_code, holiday_name,
           count(*)::INT AS occurrences,
           round(avg(temperature_2m_max)::DECIMAL(18, 10), 1)::DOUBLE AS avg_max_temp,
           round(avg(precipitation_sum)::DECIMAL(18, 10), 1)::DOUBLE AS avg_precip
    FROM stg_weather
    JOIN amended USING (date_key, country_code)
    JOIN variants USING (country_code, holiday_name)
    GROUP BY ALL
)
SELECT city, country_code, holiday_name,
       CASE WHEN earlier.occurrences IS NULL THEN 'added'
            WHEN later.occurrences IS NULL THEN 'removed'
            WHEN earlier.occurrences = later.occurrences
                 AND earlier.avg_max_temp IS NOT DISTINCT FROM later.avg_max_temp
                 AND earlier.avg_precip IS NOT DISTINCT FROM later.avg_precip THEN 'same'
            ELSE 'restated' END AS change_type,
       earlier.occurrences AS old_occurrences, later.occurrences AS new_occurrences,
       earlier.avg_max_temp AS old_avg_max_temp, later.avg_max_temp AS new_avg_max_temp,
       earlier.avg_precip AS old_avg_precip, later.avg_precip AS new_avg_precip
FROM mart_per_holiday AS earlier
FULL JOIN restated AS later USING (city, country_code, holiday_name)
