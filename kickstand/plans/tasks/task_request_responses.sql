SELECT request.request_id,
    CASE
        WHEN task.idempotency_key IS NULL THEN 'rejected'
        WHEN task.request_id = request.request_id THEN 'created'
        ELSE 'replayed'
    END AS outcome,
    task.station_id, task.action, task.bike_count, task.created_at AS task_created_at,
    task.station_id <> request.station_id OR task.action <> request.action
        OR task.bike_count <> request.bike_count AS body_differs
FROM task_requests request
LEFT JOIN {{ tasks_after_intake }} task ON task.idempotency_key = request.idempotency_key
    AND request.station_id IS NOT NULL AND request.action IN ('pickup', 'dropoff')
    AND request.bike_count > 0
QUALIFY row_number() OVER (PARTITION BY request.request_id ORDER BY task.id) = 1
