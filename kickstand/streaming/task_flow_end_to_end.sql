WITH delivered AS (FROM {{ task_event_consumer }}),
in_topic AS (
    SELECT try_cast(json_extract(try_cast(msg_value AS JSON), '$.aggregate_id')::VARCHAR AS BIGINT) AS id
    FROM topic_messages
    WHERE topic = 'rebalance.tasks'
),
last_ids AS (
    SELECT
        greatest((SELECT max(id) FROM outbox), (SELECT max(outbox_id) FROM delivered), 0) AS event,
        greatest(
            (SELECT max(id) FROM rebalance_tasks), (SELECT max(aggregate_id) FROM outbox),
            (SELECT max(id) FROM in_topic), 0
        ) AS task
),
created AS (
    SELECT *, row_number() OVER (ORDER BY created_at, idempotency_key) AS number
    FROM {{ tasks_after_intake }}
    WHERE id IS NULL
),
pending AS (
    SELECT *, json_extract(try_cast(payload AS JSON), ['$.station_id', '$.action', '$.bike_count']) AS body
    FROM outbox
    WHERE published_at IS NULL AND event_type = 'rebalance_task.created'
        AND id NOT IN (SELECT outbox_id FROM delivered)
)
SELECT outbox_id, event_type, aggregate_id, NULL AS idempotency_key, station_id, action, bike_count,
    created_at
FROM delivered
UNION ALL
SELECT id, event_type, aggregate_id, NULL,
    if(json_type(body[1]) = 'VARCHAR', json_extract_string(body[1], '$'), NULL),
    if(json_type(body[2]) = 'VARCHAR', json_extract_string(body[2], '$'), NULL),
    try_cast(body[3]::VARCHAR AS INT), created_at
FROM pending
UNION ALL
SELECT event + number, 'rebalance_task.created', task + number, idempotency_key, station_id, action,
    bike_count, created_at
FROM created, last_ids
