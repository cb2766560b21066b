SELECT coalesce(region_id, '(none)') AS region_id, action,
    count(DISTINCT station_id) AS station_count, count(*) AS open_tasks,
    sum(bike_count)::BIGINT AS bikes,
    count(*) FILTER (created_at < (SELECT max(created_at) FROM rebalance_tasks) - INTERVAL 1 HOUR)
        AS overdue,
    min(created_at) AS oldest_created_at
FROM rebalance_tasks LEFT JOIN {{ current_stations }} USING (station_id)
WHERE status IN ('pending', 'in_progress')
GROUP BY 1, 2
