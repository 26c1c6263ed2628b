-- Every observed holiday with its rainfall band.
SELECT date_key, city, country_code, holiday_name,
       rain AS precipitation_mm, high AS max_temp_c, low AS min_temp_c,
       CASE WHEN rain >= 20 THEN 'Extreme Downpour (>20mm)'
            WHEN rain >= 10 THEN 'Heavy Rain (10-20mm)'
            WHEN rain > 0 THEN 'Light/Moderate Rain'
            ELSE 'Dry' END AS rain_category
FROM fact_days
WHERE is_holiday
