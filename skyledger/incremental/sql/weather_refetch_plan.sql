-- The runs of days that each configured location lacks in the window of the default run.
WITH places AS (
    SELECT DISTINCT ON (2, 3) city_id, trim(city, ' ') AS city, upper(trim(country_code, ' ')) AS country_code, lat, lon
    FROM city_config
    ORDER BY city_id
), absent AS (
    SELECT *, date_key - row_number() OVER (PARTITION BY city_id ORDER BY date_key)::INT AS run
    FROM (
        SELECT *, unnest(generate_series(DATE '2019-02-28', DATE '2024-02-29', INTERVAL 1 DAY))::DATE AS date_key
        FROM places
    )
    ANTI JOIN cleaned_deliveries USING (city, country_code, date_key)
)
SELECT city_id, city, country_code, lat, lon,
       min(date_key) AS start_date, max(date_key) AS end_date, count(*)::INT AS missing_days
FROM absent
GROUP BY city_id, city, country_code, lat, lon, run
