WITH confirmed AS (
    SELECT aggregate_id, min(observed_at) AS completed_at
    FROM {{ task_event_consumer }} JOIN {{ first_reports }} USING (station_id)
    WHERE event_type = 'rebalance_task.created'
        AND observed_at > created_at AND observed_at <= created_at + INTERVAL 60 MINUTE
        AND bike_count <= CASE action
            WHEN 'dropoff' THEN num_bikes_available WHEN 'pickup' THEN num_docks_available
        END
    GROUP BY aggregate_id
)
SELECT id, idempotency_key, station_id, action, bike_count,
    if(completed_at IS NULL, status, 'completed') AS status, created_at, completed_at
FROM rebalance_tasks
LEFT JOIN confirmed ON aggregate_id = id AND status IN ('pending', 'in_progress')
