-- Every weather response with its lists, judged on its own.
WITH documents AS (
    SELECT payload_id, city_id, attempt, TRY_CAST(if(http_status = 200, body, NULL) AS JSON) AS document
    FROM weather_payloads
), fields AS (
    SELECT payload_id, city_id, attempt,
           json_type(document) = 'OBJECT' AS is_object,
           list_transform(
               json_extract(
                   document,
                   ['$.daily.time', '$.daily.temperature_2m_max', '$.daily.temperature_2m_min',
                    '$.daily.precipitation_sum']
               ),
               lambda field: if(json_type(field) = 'ARRAY', json_extract(field, '$[*]'), NULL)
           ) AS lists
    FROM documents
)
SELECT *,
       CASE WHEN is_object IS NOT TRUE THEN 'failed'
            WHEN list_unique(list_transform(lists, lambda items: len(items))) > 1 THEN 'ragged'
            WHEN len(lists[1]) > 0 THEN 'loaded'
            ELSE 'empty' END AS outcome
FROM fields
