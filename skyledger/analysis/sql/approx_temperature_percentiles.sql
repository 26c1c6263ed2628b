-- The 5th, 50th and 95th percentile of each country's highs per day type.
SELECT country_code, day_type, count(*) AS readings,
       quantile_disc(high, 0.05) AS p05, quantile_disc(high, 0.5) AS p50, quantile_disc(high, 0.95) AS p95
FROM fact_days
WHERE high IS NOT NULL
GROUP BY ALL
