WITH recent AS (
    SELECT *, lag(num_bikes_available) OVER in_time - num_bikes_available::BIGINT AS bike_fall,
        lag(num_docks_available) OVER in_time - num_docks_available::BIGINT AS dock_fall
    FROM station_status_snapshots
    WHERE observed_at > {{ latest_ingest }} - INTERVAL 30 MINUTE
    WINDOW in_time AS (PARTITION BY station_id ORDER BY observed_at)
)
SELECT station_id, observed_at, is_installed, is_renting, is_returning,
    num_bikes_available AS bikes_now, num_docks_available AS docks_now,
    sum(bike_fall) FILTER (bike_fall > 0) OVER station AS bikes_lost,
    sum(dock_fall) FILTER (dock_fall > 0) OVER station AS docks_lost
FROM recent
WINDOW station AS (PARTITION BY station_id)
QUALIFY observed_at = max(observed_at) OVER station
