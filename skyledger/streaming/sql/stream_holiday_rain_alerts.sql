-- One alert per location and holiday with a report of heavy rain.
SELECT city, country_code, date_key, holiday_name,
       min(_ingested_at) AS first_reported_at,
       max(precipitation_sum) AS peak_mm,
       if(peak_mm >= 20, 'Extreme Downpour (>20mm)', 'Heavy Rain (10-20mm)') AS rain_category
FROM located_updates
JOIN named_holidays USING (country_code, date_key)
WHERE precipitation_sum >= 10
GROUP BY city, country_code, date_key, holiday_name
