-- The ten wettest uncleaned holiday rows, rounded for display.
SELECT place, strftime(obs_time, '%Y-%m-%d %H:%M:%S') AS date_text, city, holiday_name,
       round(rain, 1)::DOUBLE AS precipitation_mm,
       round(high, 1)::DOUBLE AS max_temp_c
FROM raw_wettest_pairs
