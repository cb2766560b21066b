-- A departure and an arrival per trip. Of a repeated local time, `instant` is the earlier one.
SELECT *, least(
    timezone('America/New_York', moved_at),
    timezone('America/New_York', moved_at - INTERVAL 1 HOUR) + INTERVAL 1 HOUR
) AS instant
FROM (
    SELECT ride_id, rideable_type, start_station_id AS station, start_station_name AS station_name,
        started_at AS moved_at, 1 AS departed, 0 AS arrived
    FROM trips
    UNION ALL
    SELECT ride_id, rideable_type, end_station_id, end_station_name, ended_at, 0, 1 FROM trips
)
WHERE station IS NOT NULL
