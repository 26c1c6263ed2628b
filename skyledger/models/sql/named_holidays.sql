-- The plain calendar: each country, day and name once.
SELECT DISTINCT country_code, date_key, holiday_name FROM stg_holidays WHERE holiday_name IS NOT NULL
