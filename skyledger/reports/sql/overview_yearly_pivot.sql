-- The yearly figures of the two default cities side by side.
SELECT printf('%04d', year) AS year,
       round(avg(avg_max_temp) FILTER (is_a)::DECIMAL(18, 8), 1)::DOUBLE AS a_max_temp,
       round(avg(avg_max_temp) FILTER (is_b)::DECIMAL(18, 8), 1)::DOUBLE AS b_max_temp,
       round(avg(total_precipitation) FILTER (is_a)::DECIMAL(18, 8), 1)::DOUBLE AS a_precipitation,
       round(avg(total_precipitation) FILTER (is_b)::DECIMAL(18, 8), 1)::DOUBLE AS b_precipitation
FROM (SELECT *, city = 'Brindlemouth' AS is_a, city = 'Kel''Ossua' AS is_b FROM mart_yearly_climate_trends)
GROUP BY ALL
