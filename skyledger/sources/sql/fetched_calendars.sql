-- Every calendar that the default run needs, with the records of its first usable response.
WITH documents AS (
    SELECT *, TRY_CAST(if(http_status = 200, body, NULL) AS JSON) AS document,
           json_extract(document, '$[*]') AS records
    FROM holiday_payloads
), needed AS (
    SELECT DISTINCT upper(trim(country_code, ' ')) AS country_code, unnest(range(2019, 2025))::INT AS calendar_year
    FROM city_config
)
SELECT country_code, calendar_year,
       count(payload_id) AS responses,
       bool_or(http_status = 404) AS is_not_offered,
       arg_min(records, payload_id) FILTER (
           json_type(document) = 'ARRAY'
           AND len(list_filter(records, lambda record: json_type(record) = 'OBJECT')) = len(records)
       ) AS records
FROM needed
LEFT JOIN documents USING (country_code, calendar_year)
GROUP BY ALL
