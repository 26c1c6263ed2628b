-- The size and date range of the fact table.
SELECT count(*) AS total_days,
       count(*) FILTER (holiday_id != 0) AS holiday_days,
       total_days - holiday_days AS non_holiday_days,
       min(date_key) AS earliest_date,
       max(date_key) AS latest_date
FROM fact_days
