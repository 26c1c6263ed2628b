-- Every variant of a holiday under the holiday's id, and the member for regular days.
SELECT DISTINCT
       dense_rank() OVER (ORDER BY country_code, holiday_name)::INT AS holiday_id,
       holiday_name, local_name, country_code, is_global, holiday_type
FROM stg_holidays
UNION ALL
VALUES (0, 'No Holiday', 'No Holiday', 'ALL', true, 'None')
