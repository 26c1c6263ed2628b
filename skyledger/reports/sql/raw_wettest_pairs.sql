-- The ten wettest uncleaned holiday rows.
SELECT *, row_number() OVER (ORDER BY rain DESC, obs_time, city, holiday_name, high)::INT AS place
FROM raw_pairs
WHERE day_type = 'Holiday'
QUALIFY place <= 10
