-- Every configured location's last delivery as of the default run.
SELECT city, country_code,
       max(date_key) AS last_date,
       max(_ingested_at) AS last_ingested_at,
       (DATE '2024-03-07' - last_ingested_at::DATE)::INT AS age_days,
       CASE WHEN age_days <= 7 THEN 'weekly'
            WHEN age_days <= 31 THEN 'monthly'
            WHEN age_days > 31 THEN 'stale'
            ELSE 'never' END AS status
FROM configured_locations
LEFT JOIN cleaned_deliveries USING (city, country_code)
GROUP BY city, country_code
