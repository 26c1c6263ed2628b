-- Each year's mean high against the location's other years and the year before.
SELECT city, country_code, year,
       avg(high) AS avg_max_temp,
       avg(high) - sum(sum(high)) OVER other_years / sum(count(high)) OVER other_years AS anomaly,
       avg(high) - max(avg(high)) OVER year_before AS year_change,
       count(DISTINCT date_key)::INT AS distinct_days,
       distinct_days < make_date(year + 1, 1, 1) - make_date(year, 1, 1) AS is_partial
FROM fact_days
GROUP BY city, country_code, year
WINDOW other_years AS (
           PARTITION BY city, country_code ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
       ),
       year_before AS (PARTITION BY city, country_code ORDER BY year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)
