-- The runs of absent days in each location's series.
WITH days AS (
    SELECT city, country_code, date_key,
           lag(date_key) OVER (PARTITION BY city, country_code ORDER BY date_key) AS previous
    FROM cleaned_deliveries
    WHERE country_code IS NOT NULL
)
SELECT city, country_code, previous + 1 AS gap_start, date_key - 1 AS gap_end,
       (date_key - previous - 1)::INT AS missing_days
FROM days
WHERE missing_days > 0
