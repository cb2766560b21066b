WITH parsed AS (
    SELECT *, if(json_valid(body), body, NULL) AS answer,
        json_extract(answer, '$.data.stations[*]') AS records
    FROM status_polls
)
SELECT *, CASE
    WHEN http_status IS NULL OR http_status NOT BETWEEN 200 AND 299 THEN 'http_error'
    WHEN answer IS NULL THEN 'bad_json'
    WHEN json_type(answer, '$.data.stations') = 'ARRAY' AND len(records) = len(
        list_filter(records, lambda record: json_type(record, '$.station_id') = 'VARCHAR')
    ) THEN 'ok'
    ELSE 'bad_shape'
END AS outcome
FROM parsed
