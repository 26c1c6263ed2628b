-- The monthly highs of the two default cities side by side.
SELECT month_name,
       round(avg(avg_max_temp) FILTER (is_a AND day_type = 'Holiday')::DECIMAL(18, 10), 1)::DOUBLE AS a_holiday,
       round(avg(avg_max_temp) FILTER (is_a AND day_type != 'Holiday')::DECIMAL(18, 10), 1)::DOUBLE AS a_regular,
       round(avg(avg_max_temp) FILTER (is_b AND day_type = 'Holiday')::DECIMAL(18, 10), 1)::DOUBLE AS b_holiday,
       round(avg(avg_max_temp) FILTER (is_b AND day_type != 'Holiday')::DECIMAL(18, 10), 1)::DOUBLE AS b_regular
FROM (SELECT *, city = 'Brindlemouth' AS is_a, city = 'Kel''Ossua' AS is_b FROM mart_monthly_seasonality)
GROUP BY ALL
