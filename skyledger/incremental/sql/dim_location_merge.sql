-- The location dimension, followed by the newly delivered locations in order of arrival.
WITH arrivals AS (
    SELECT city, delivered.country_code, min(_ingested_at) AS arrived_at
    FROM cleaned_deliveries AS delivered
    ANTI JOIN dim_location AS known
         ON city_name = city AND known.country_code IS NOT DISTINCT FROM delivered.country_code
    GROUP BY ALL
)
SELECT *, false AS is_new FROM dim_location
UNION ALL
SELECT ((SELECT count(*) FROM dim_location) + row_number() OVER (ORDER BY arrived_at, city, country_code))::INT,
       city, country_code, coalesce(timezone, 'UTC'), coalesce(climate_zone, 'Unknown'), true
FROM arrivals
LEFT JOIN country_zones USING (country_code)
