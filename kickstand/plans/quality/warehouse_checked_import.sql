WITH rides AS (FROM trips UNION ALL BY NAME FROM {{ trip_csv_scan }}),
tasks AS (FROM rebalance_tasks UNION ALL BY NAME SELECT *, 'pending' AS status FROM task_requests),
offered(table_name, incomplete, invalid, unique_key) AS (
    SELECT 'trips',
        ride_id IS NULL OR rideable_type IS NULL OR started_at IS NULL OR ended_at IS NULL
            OR member_casual IS NULL,
        false, ride_id
    FROM rides
    UNION ALL
    SELECT 'stations', false, valid_to <= valid_from, if(valid_to IS NULL, station_id, NULL)
    FROM stations
    UNION ALL
    SELECT 'station_status_snapshots', false, false, station_id || ' ' || epoch_us(observed_at)
    FROM station_status_snapshots
    UNION ALL
    SELECT 'weather_hourly', false, false, NULL FROM weather_hourly
    UNION ALL
    SELECT 'rebalance_tasks',
        idempotency_key IS NULL OR station_id IS NULL OR action IS NULL OR bike_count IS NULL,
        action NOT IN ('pickup', 'dropoff') OR bike_count <= 0
            OR status NOT IN ('pending', 'in_progress', 'completed', 'cancelled'),
        idempotency_key
    FROM tasks
    UNION ALL
    SELECT 'outbox', false, NOT json_valid(payload), NULL FROM outbox
),
judged AS (
    SELECT table_name, CASE
        WHEN incomplete THEN 'not_null'
        WHEN invalid THEN 'check'
        WHEN unique_key IS NOT NULL AND row_number() OVER (
            PARTITION BY table_name, unique_key, incomplete, invalid IS TRUE
        ) > 1 THEN 'unique'
        ELSE 'stored'
    END AS outcome
    FROM offered
)
SELECT table_name, outcome, count(*) AS row_count FROM judged GROUP BY ALL
