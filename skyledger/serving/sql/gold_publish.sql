-- Every published name with the rows of its model.
WITH names (published_name, model, kind) AS (
    SELECT unnest([model, 'gold_' || model]), model, unnest(['table', 'prefixed'])
    FROM warehouse_build
    WHERE layer = 'gold'
    UNION ALL
    VALUES ('summary', 'mart_weather_summary', 'alias'),
           ('per_holiday', 'mart_per_holiday', 'alias'),
           ('yearly_trend', 'mart_yearly_climate_trends', 'alias'),
           ('monthly_trend', 'mart_monthly_seasonality', 'alias'),
           ('rain_probability', 'mart_rain_probability', 'alias'),
           ('wettest_holidays', 'mart_extreme_weather_events', 'alias'),
           ('fact_weather_holiday', 'fact_daily_weather', 'alias')
)
SELECT names.*, kind != 'prefixed' AS listed, row_count FROM names JOIN warehouse_build USING (model)
