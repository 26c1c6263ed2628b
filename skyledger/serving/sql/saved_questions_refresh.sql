-- The figures of the eight saved questions, one per row.
WITH answers (question, city, row_label, figures) AS (
    SELECT 1, city, day_type, to_json(struct_pack(*COLUMNS(* EXCLUDE (city, day_type)))) FROM raw_summary
    UNION ALL
    SELECT 2, city, day_type, to_json(struct_pack(avg_max_temp)) FROM raw_summary
    UNION ALL
    SELECT 3, city, holiday_name, to_json(struct_pack(*COLUMNS(* EXCLUDE (city, holiday_name)))) FROM raw_per_holiday
    UNION ALL
    SELECT 4, city, place::VARCHAR, to_json({precipitation_mm: rain::VARCHAR, max_temp_c: high::VARCHAR})
    FROM raw_wettest_pairs
    UNION ALL
    SELECT 5, city, year::VARCHAR, to_json(struct_pack(avg_max_temp, avg_min_temp)) FROM raw_yearly
    UNION ALL
    SELECT 6, city, year::VARCHAR, to_json(struct_pack(total_precipitation)) FROM raw_yearly
    UNION ALL
    SELECT 7, city, month || '|' || day_type, to_json(struct_pack(avg_max_temp)) FROM raw_monthly
    UNION ALL
    SELECT 8, city, day_type, to_json(struct_pack(total_days, rainy_days, pct_rainy)) FROM raw_rain_probability
)
SELECT question, city, row_label,
       unnest(json_keys(figures)) AS metric, unnest(figures ->> '$.*')::DOUBLE AS metric_value
FROM answers
