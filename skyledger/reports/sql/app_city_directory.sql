-- Each city with its first country, its date range and its months with holidays.
WITH countries AS (
    SELECT city_name AS city, min(country_code) AS country_code FROM dim_location GROUP BY ALL
), months AS (
    SELECT city, month, min(date_key) AS first_date, max(date_key) AS last_date, bool_or(is_holiday) AS has_holiday
    FROM fact_days
    GROUP BY ALL
)
SELECT city, country_code, min(first_date) AS first_date, max(last_date) AS last_date,
       coalesce(string_agg(strftime(months.first_date, '%b'), ', ' ORDER BY month) FILTER (has_holiday), '')
           AS holiday_months
FROM countries
LEFT JOIN months USING (city)
GROUP BY ALL
