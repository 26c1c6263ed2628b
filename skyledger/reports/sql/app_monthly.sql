-- Each city's monthly means per kind of day.
SELECT city, month, if(is_holiday, 'Holiday', 'Regular') AS day_kind, strftime(date_key, '%b') AS month_name,
       avg(high) AS avg_max, avg(rain) AS avg_precip
FROM fact_days
GROUP BY ALL
