-- The holiday table after the default run: its rows, or the old ones if it has none.
SELECT *, true AS replaced FROM ingest_holiday_payloads
UNION ALL
SELECT *, false FROM bronze_holidays WHERE NOT EXISTS (FROM ingest_holiday_payloads)
