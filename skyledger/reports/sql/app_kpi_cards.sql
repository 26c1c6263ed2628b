-- Each city's headline figures as text, with the sign of the unrounded value.
SELECT city,
       format('{:,}', total_days) AS total_days_text,
       round(years_covered::DECIMAL(18, 10), 1)::VARCHAR AS years_text,
       if(avg_max_holiday < 0, '-', '') || round(abs(avg_max_holiday)::DECIMAL(18, 10), 1) || '°C' AS temp_text,
       if(temp_diff < 0, '-', '+') || round(abs(temp_diff)::DECIMAL(18, 10), 1) || '°C vs regular' AS temp_delta_text,
       round(avg_precip_holiday::DECIMAL(18, 10), 1) || ' mm' AS precip_text,
       if(precip_diff < 0, '-', '+') || round(abs(precip_diff)::DECIMAL(18, 10), 1) || ' mm vs regular'
           AS precip_delta_text
FROM app_kpis
