-- The figures of the default city's report, one per row.
WITH sections (section, city, row_label, figures) AS (
    SELECT 'app_kpis', city, '', to_json(struct_pack(*COLUMNS(* EXCLUDE (city, temp_label, precip_label))))
    FROM app_kpis
    UNION ALL
    SELECT 'app_rain_compare', city, '', to_json(struct_pack(*COLUMNS('^pct_'))) FROM app_rain_compare
    UNION ALL
    SELECT 'app_holiday_stats', city, holiday_name,
           to_json(struct_pack(occurrences, avg_max, avg_min, avg_precip, hottest, coldest, place))
    FROM app_holiday_stats
    UNION ALL
    SELECT 'app_monthly', city, month || '|' || day_kind, to_json(struct_pack(avg_max, avg_precip)) FROM app_monthly
    UNION ALL
    SELECT 'app_yearly_records', city, year::VARCHAR, to_json(struct_pack(avg_max, avg_min, total_precip, num_days))
    FROM app_yearly_records
    UNION ALL
    SELECT 'app_holiday_records', city, list_name || '|' || place, to_json(struct_pack(precip_mm, max_temp_c))
    FROM app_holiday_records
)
SELECT section, row_label, unnest(json_keys(figures)) AS metric, unnest(figures ->> '$.*')::DOUBLE AS metric_value
FROM sections
WHERE city = 'Kel''Ossua'
