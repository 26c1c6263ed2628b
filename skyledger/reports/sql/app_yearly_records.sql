-- Each city's years, with the hottest and the wettest one marked.
WITH years AS (
    SELECT city, year, avg((high * 100)::DOUBLE) / 100 AS avg_max, avg(low) AS avg_min,
           coalesce(sum(rain), 0)::DOUBLE AS total_precip, count(*) AS num_days
    FROM fact_days
    GROUP BY ALL
)
SELECT *,
       year = first(year) OVER (PARTITION BY city ORDER BY avg_max DESC, year) AND avg_max IS NOT NULL AS is_hottest,
       year = first(year) OVER (PARTITION BY city ORDER BY total_precip DESC, year) AS is_wettest
FROM years
