-- Every uncleaned observation with a holiday flag and label.
SELECT strftime(obs_time, '%Y-%m-%d %H:%M:%S') AS date_text, city,
       temperature_2m_max AS max_temp,
       precipitation_sum AS precipitation,
       (day_type = 'Holiday')::INT AS is_holiday,
       coalesce(holiday_name, 'Regular Day') AS day_label
FROM raw_pairs
