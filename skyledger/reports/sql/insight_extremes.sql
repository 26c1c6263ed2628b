-- How the hottest and the coldest 5% of all days divide between the day types.
WITH ranked AS (
    SELECT keyed_day_type, rank() OVER (ORDER BY high) - 1 AS colder, greatest(count(*) OVER () - 1, 1) AS others
    FROM fact_days
)
SELECT keyed_day_type AS day_type,
       count(*) FILTER (100 * colder >= 95 * others) AS top_5pct_hot_days,
       count(*) FILTER (100 * colder <= 5 * others) AS bottom_5pct_cold_days,
       count(*) AS total_days
FROM ranked
GROUP BY ALL
