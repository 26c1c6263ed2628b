-- Each city's five wettest and five hottest rain-free holidays.
WITH candidates AS (
    SELECT *, 'wettest' AS list_name, rain AS score FROM fact_days
    UNION ALL
    SELECT *, 'hot_dry', high FROM fact_days WHERE rain = 0
)
SELECT city, list_name,
       row_number() OVER (PARTITION BY city, list_name ORDER BY score DESC, date_key, holiday_name, high)::INT AS place,
       date_key, holiday_name, round(rain, 1)::DOUBLE AS precip_mm, round(high, 1)::DOUBLE AS max_temp_c
FROM candidates
WHERE is_holiday AND score IS NOT NULL
QUALIFY place <= 5
