-- The observed locations, numbered by name and country.
SELECT row_number() OVER (ORDER BY city, country_code)::INT AS location_id,
       city AS city_name,
       country_code,
       coalesce(timezone, 'UTC') AS timezone,
       coalesce(climate_zone, 'Unknown') AS climate_zone
FROM (SELECT DISTINCT city, country_code FROM stg_weather)
LEFT JOIN country_zones USING (country_code)
