SELECT coalesce(
        id,
        row_number() OVER (PARTITION BY id ORDER BY created_at, idempotency_key) + coalesce(
            greatest((SELECT max(id) FROM rebalance_tasks), (SELECT max(aggregate_id) FROM outbox)),
            0
        )
    ) AS id,
    idempotency_key, station_id, action, bike_count, status, created_at,
    (request_id IS NOT NULL)::BIGINT AS new_events
FROM {{ tasks_after_intake }}
