-- Stored tasks, and for each new key its first valid request. New tasks have no id yet.
SELECT * FROM (
    FROM rebalance_tasks
    UNION ALL BY NAME
    SELECT * RENAME (received_at AS created_at), 'pending' AS status
    FROM task_requests
    WHERE idempotency_key IS NOT NULL AND station_id IS NOT NULL
        AND action IN ('pickup', 'dropoff') AND bike_count > 0
)
QUALIFY id IS NOT NULL OR row_number() OVER (
    PARTITION BY idempotency_key ORDER BY id NULLS LAST, created_at, request_id
) = 1
