WITH responses AS (
    SELECT episode.station_id, kind, started_at, duration_seconds, min(created_at) AS first_task_at
    FROM {{ dockout_episodes }} episode
    LEFT JOIN (FROM rebalance_tasks WHERE status <> 'cancelled') task
        ON task.station_id = episode.station_id
        AND action = if(kind = 'empty', 'dropoff', 'pickup')
        AND created_at > started_at - INTERVAL 1 HOUR AND created_at < ended_at
    GROUP BY ALL
)
SELECT station_id, kind, count(*) FILTER (first_task_at <= started_at) AS foreseen,
    count(*) FILTER (first_task_at > started_at) AS answered,
    count(*) FILTER (first_task_at IS NULL) AS missed,
    sum(if(first_task_at IS NULL, duration_seconds, 0)) AS missed_seconds
FROM responses
GROUP BY station_id, kind
