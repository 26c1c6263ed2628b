-- Each cleaned bronze row once.
SELECT DISTINCT * EXCLUDE (is_update) FROM cleaned_deliveries WHERE NOT is_update
