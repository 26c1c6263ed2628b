-- The answer to the example question: how wet each climate zone's holidays are per season.
SELECT climate_zone AS "Climate Zone", season_temperate AS "Season",
       count(*) AS "# Holidays",
       count(*) FILTER (rain >= 1) AS "Wet Holidays",
       max(rain) AS "Most Rain (mm)"
FROM fact_days
JOIN dim_location USING (location_id)
JOIN dim_date USING (date_key)
WHERE is_holiday
GROUP BY ALL
