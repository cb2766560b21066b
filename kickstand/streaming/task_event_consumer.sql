WITH parsed AS (
    SELECT log_offset, if(json_valid(msg_value), msg_value, NULL) AS envelope
    FROM topic_messages
    WHERE topic = 'rebalance.tasks'
), read AS (
    SELECT log_offset,
        list_transform(
            json_extract(envelope, ['$.outbox_id', '$.aggregate_id', '$.payload.bike_count']),
            lambda raw: try_cast(raw::VARCHAR AS DOUBLE)
        ) AS numbers,
        list_transform(numbers, lambda n: if(n = floor(n), try_cast(n AS BIGINT), NULL)) AS wholes,
        list_transform(
            json_extract(
                envelope,
                ['$.event_type', '$.payload.station_id', '$.payload.action', '$.created_at']
            ),
            lambda raw: if(json_type(raw) = 'VARCHAR', json_extract_string(raw, '$'), NULL)
        ) AS texts
    FROM parsed
)
SELECT wholes[1] AS outbox_id, log_offset AS first_offset, texts[1] AS event_type,
    wholes[2] AS aggregate_id, texts[2] AS station_id, texts[3] AS action,
    try_cast(wholes[3] AS INT) AS bike_count, try_cast(texts[4] AS TIMESTAMPTZ) AS created_at
FROM read
WHERE outbox_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY outbox_id ORDER BY log_offset) = 1
