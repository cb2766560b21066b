WITH open_rows AS (FROM stations WHERE valid_to IS NULL),
snapshots AS (FROM station_status_snapshots),
tasks AS (FROM rebalance_tasks),
known AS (SELECT station_id FROM stations)
SELECT *, failures = 0 AS passed FROM (
    SELECT 'version_range' AS check_name, count(*) AS failures
    FROM stations WHERE valid_to <= valid_from
    UNION ALL SELECT 'several_open_rows', count(*)
    FROM (SELECT station_id FROM open_rows GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'shared_short_name', count(short_name)
    FROM (SELECT short_name FROM open_rows GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'snapshot_time', count(*)
    FROM snapshots WHERE epoch_us(observed_at) <> last_reported::HUGEINT * 1000000
    UNION ALL SELECT 'snapshot_negative', count(*)
    FROM snapshots WHERE least(*COLUMNS('^num_')) < 0
    UNION ALL SELECT 'snapshot_unknown_station', count(*)
    FROM snapshots WHERE station_id NOT IN (FROM known)
    UNION ALL SELECT 'task_unknown_station', count(*)
    FROM tasks WHERE station_id NOT IN (FROM known)
    UNION ALL SELECT 'task_action', count(*) FROM tasks WHERE action NOT IN ('pickup', 'dropoff')
    UNION ALL SELECT 'task_bike_count', count(*) FROM tasks WHERE bike_count <= 0
    UNION ALL SELECT 'task_status', count(*)
    FROM tasks WHERE status NOT IN ('pending', 'in_progress', 'completed', 'cancelled')
    UNION ALL SELECT 'task_without_event', count(*)
    FROM tasks
    WHERE id NOT IN (SELECT aggregate_id FROM outbox WHERE event_type = 'rebalance_task.created')
)
