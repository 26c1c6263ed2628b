-- The rows of each panel: its figures in the dashboards' refreshes, counted once for all their metrics.
WITH figures AS (
    SELECT 'city' AS dashboard, city, panel, metric FROM city_dashboard_refresh
    UNION ALL
    SELECT 'overview', NULL, panel, metric FROM overview_dashboard_refresh
), checked (dashboard, city) AS (
    SELECT 'overview', NULL UNION SELECT 'city', city FROM city_config
)
SELECT checked.*, number::INT AS panel,
       count(metric) // greatest(count(DISTINCT metric), 1) AS row_count,
       IF(count(metric) > 0, 'PASS', 'WARN') AS status,
       NULL::VARCHAR AS error
FROM checked
CROSS JOIN range(1, 9) AS numbers (number)
LEFT JOIN figures
     ON figures.dashboard = checked.dashboard AND figures.city IS NOT DISTINCT FROM checked.city
    AND figures.panel = number
GROUP BY checked.dashboard, checked.city, number
