-- Locations and countries without a partner, and the rows that carry them.
WITH weather AS (
    SELECT city, country_code FROM stg_weather WHERE country_code IS NOT NULL
), orphans (check_name, city, country_code) AS (
    SELECT 'weather_not_configured', * FROM weather ANTI JOIN configured_locations USING (city, country_code)
    UNION ALL
    SELECT 'configured_without_weather', * FROM configured_locations ANTI JOIN weather USING (city, country_code)
    UNION ALL
    SELECT 'country_without_calendar', NULL, country_code FROM weather ANTI JOIN stg_holidays USING (country_code)
    UNION ALL
    SELECT 'country_without_zone', NULL, country_code FROM weather ANTI JOIN country_zones USING (country_code)
)
SELECT *, count(*) AS row_count FROM orphans GROUP BY ALL
