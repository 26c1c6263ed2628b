-- The mart's monthly highs with a column per day type.
SELECT city, month_name,
       round(avg(avg_max_temp) FILTER (day_type = 'Holiday')::DECIMAL(18, 10), 1)::DOUBLE AS holiday_max,
       round(avg(avg_max_temp) FILTER (day_type != 'Holiday')::DECIMAL(18, 10), 1)::DOUBLE AS regular_max
FROM mart_monthly_seasonality
GROUP BY ALL
