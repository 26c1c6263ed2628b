-- How the holiday fetch went for every configured country and year.
SELECT country_code, calendar_year, responses,
       CASE WHEN responses = 0 THEN 'missing'
            WHEN records IS NULL THEN if(is_not_offered, 'not_offered', 'failed')
            ELSE if(len(records) = 0, 'empty', 'loaded') END AS outcome,
       coalesce(len(records), 0)::INT AS delivered_holidays
FROM fetched_calendars
