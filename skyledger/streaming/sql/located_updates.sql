-- The cleaned updates that have a country, with the winning reading of each day marked.
SELECT *,
       1 = row_number() OVER (
           PARTITION BY date_key, city, country_code
           ORDER BY _ingested_at DESC, _batch_id DESC,
                    temperature_2m_max DESC, temperature_2m_min DESC, precipitation_sum DESC
       ) AS is_winner
FROM cleaned_deliveries
WHERE is_update AND country_code IS NOT NULL
