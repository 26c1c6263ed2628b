-- The figures of the overview's eight panels, one per row.
WITH panels (panel, city, row_label, figures) AS (
    SELECT 1, city, day_type, to_json(struct_pack(num_days, avg_max_temp, avg_min_temp, avg_precipitation))
    FROM mart_weather_summary
    UNION ALL
    SELECT 2, city, NULL, to_json(struct_pack(holiday_max_temp, regular_max_temp)) FROM overview_day_type_pivot
    UNION ALL
    SELECT 3, city, NULL, to_json(struct_pack(holiday_pct_rainy, regular_pct_rainy)) FROM overview_day_type_pivot
    UNION ALL
    SELECT 4, city, holiday_name, to_json(struct_pack(*COLUMNS(* EXCLUDE (city, country_code, holiday_name))))
    FROM mart_per_holiday
    UNION ALL
    SELECT 5, NULL, year, to_json(struct_pack(a_max_temp, b_max_temp)) FROM overview_yearly_pivot
    UNION ALL
    SELECT 6, NULL, year, to_json(struct_pack(a_precipitation, b_precipitation)) FROM overview_yearly_pivot
    UNION ALL
    SELECT 7, NULL, month_name, to_json(struct_pack(*COLUMNS(* EXCLUDE (month_name)))) FROM overview_monthly_pivot
    UNION ALL
    SELECT 8, city, place::VARCHAR, to_json(struct_pack(precipitation_mm, max_temp_c)) FROM overview_wettest_ranking
)
SELECT panel, city, row_label, unnest(json_keys(figures)) AS metric, unnest(figures ->> '$.*')::DOUBLE AS metric_value
FROM panels
