-- The figures of every city's eight panels, one per row.
WITH panels (city, panel, row_label, figures) AS (
    SELECT city, 1, day_type, to_json(struct_pack(num_days, avg_max_temp, avg_min_temp, avg_precipitation))
    FROM mart_weather_summary
    UNION ALL
    SELECT city, 2, day_type, to_json(struct_pack(avg_max_temp, avg_min_temp)) FROM mart_weather_summary
    UNION ALL
    SELECT city, 3, day_type, to_json(struct_pack(pct_rainy, pct_heavy_rain)) FROM mart_rain_probability
    UNION ALL
    SELECT city, 4, holiday_name, to_json(struct_pack(*COLUMNS(* EXCLUDE (city, country_code, holiday_name))))
    FROM mart_per_holiday
    UNION ALL
    SELECT city, 5, year::VARCHAR, to_json(struct_pack(avg_max_temp, avg_min_temp)) FROM mart_yearly_climate_trends
    UNION ALL
    SELECT city, 6, year::VARCHAR, to_json(struct_pack(total_precipitation)) FROM mart_yearly_climate_trends
    UNION ALL
    SELECT city, 7, month_name, to_json(struct_pack(holiday_max, regular_max)) FROM city_monthly_pivot
    UNION ALL
    SELECT city, 8, place::VARCHAR, to_json(struct_pack(precipitation_mm, max_temp_c)) FROM city_wettest_holidays
)
SELECT city, panel, row_label, unnest(json_keys(figures)) AS metric, unnest(figures ->> '$.*')::DOUBLE AS metric_value
FROM panels
