SELECT id AS task_id, task.station_id, action, bike_count,
    arg_max(num_bikes_available, observed_at) FILTER (observed_at <= created_at) AS bikes_before,
    arg_max(num_bikes_available, observed_at) FILTER (observed_at > created_at) AS bikes_after,
    (bikes_after - bikes_before) * if(action = 'dropoff', 1, -1) AS bikes_moved,
    count(*) FILTER (
        observed_at > created_at
        AND if(action = 'dropoff', num_bikes_available, num_docks_available) <= 0
    ) AS dockout_reports
FROM rebalance_tasks task
LEFT JOIN station_status_snapshots report ON report.station_id = task.station_id
    AND observed_at BETWEEN created_at - INTERVAL 20 MINUTE AND created_at + INTERVAL 60 MINUTE
WHERE status = 'completed' AND action IN ('pickup', 'dropoff')
GROUP BY 1, 2, 3, 4
