-- The rows, locations and location-days per year and country, and per year for all countries.
SELECT year, country_code,
       count(*) AS row_count,
       count(DISTINCT (city, country_code)) AS locations,
       count(DISTINCT (city, country_code, date_key)) AS location_days
FROM (SELECT *, year(date_key)::INT AS year FROM cleaned_deliveries WHERE country_code IS NOT NULL)
GROUP BY GROUPING SETS ((year, country_code), (year))
