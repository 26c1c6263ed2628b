-- The holidays on one side only, in the countries and years that both sides have.
WITH entries AS (
    SELECT *, 'removed' AS change_type FROM named_holidays
    UNION
    SELECT upper(trim(country_code, ' ')), holiday_date::DATE, trim(holiday_name, ' '), 'added'
    FROM ingest_holiday_payloads
    WHERE country_code IS NOT NULL AND holiday_date IS NOT NULL AND holiday_name IS NOT NULL
), changes AS (
    SELECT * FROM entries
    QUALIFY count(*) OVER (PARTITION BY country_code, date_key, holiday_name) = 1
        AND count(DISTINCT change_type) OVER (PARTITION BY country_code, year(date_key)) = 2
)
SELECT changes.*, count(city) AS affected_rows
FROM changes
LEFT JOIN stg_weather USING (country_code, date_key)
GROUP BY ALL
