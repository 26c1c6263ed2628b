-- The uncleaned weather, with each finite measure also as the decimal number that it prints as.
SELECT *,
       TRY_CAST(temperature_2m_max::VARCHAR AS DECIMAL(38, 18)) AS high,
       TRY_CAST(temperature_2m_min::VARCHAR AS DECIMAL(38, 18)) AS low,
       TRY_CAST(precipitation_sum::VARCHAR AS DECIMAL(38, 18)) AS rain
FROM bronze_weather
