-- The uncleaned weather and holidays as one wide table.
SELECT strftime(obs_time, '%Y-%m-%d %H:%M:%S') AS date_key,
       city, country_code, temperature_2m_max, temperature_2m_min, precipitation_sum,
       year(obs_time)::INT AS year,
       month(obs_time)::INT AS month,
       if(isodow(obs_time) > 5, 1, 0) AS is_weekend,
       coalesce(holiday_name, 'Not a Holiday') AS holiday_name,
       day_type
FROM raw_pairs
