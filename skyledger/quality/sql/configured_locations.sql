-- The city list with cleaned names and codes.
SELECT trim(city, ' ') AS city, upper(trim(country_code, ' ')) AS country_code FROM city_config
