-- The figures of the nine sections, one per row.
WITH sections (section, row_label, figures) AS (
    SELECT 1, '', to_json(struct_pack(total_days, holiday_days, non_holiday_days)) FROM insight_overall
    UNION ALL
    SELECT 2, day_type, to_json(struct_pack(*COLUMNS(* EXCLUDE (day_type)))) FROM insight_day_type
    UNION ALL
    SELECT 3, holiday_name, to_json(struct_pack(*COLUMNS(* EXCLUDE (holiday_name)))) FROM insight_per_holiday
    UNION ALL
    SELECT 4, month::VARCHAR, to_json(struct_pack(*COLUMNS(* EXCLUDE (month)))) FROM insight_seasonal
    UNION ALL
    SELECT 5, day_type, to_json(struct_pack(*COLUMNS(* EXCLUDE (day_type)))) FROM insight_rain
    UNION ALL
    SELECT 6, year::VARCHAR, to_json(struct_pack(*COLUMNS(* EXCLUDE (year)))) FROM insight_yearly
    UNION ALL
    SELECT 7, holiday_timing, to_json(struct_pack(*COLUMNS(* EXCLUDE (holiday_timing)))) FROM insight_weekend_holidays
    UNION ALL
    SELECT 8, list_name || '|' || place, to_json(struct_pack(precipitation_sum, temperature_2m_max))
    FROM insight_holiday_records
    UNION ALL
    SELECT 9, day_type, to_json(struct_pack(*COLUMNS(* EXCLUDE (day_type)))) FROM insight_extremes
)
SELECT section, row_label, unnest(json_keys(figures)) AS metric, unnest(figures ->> '$.*')::DOUBLE AS metric_value
FROM sections
