-- The weather table after the default run: its rows, or the old ones if it has none.
SELECT *, true AS replaced FROM ingest_weather_payloads
UNION ALL
SELECT *, false FROM bronze_weather WHERE NOT EXISTS (FROM ingest_weather_payloads)
