SELECT *, num_bikes_available::BIGINT - lag(num_bikes_available) OVER in_time AS bike_delta,
    (epoch_us(observed_at) - epoch_us(lag(observed_at) OVER in_time)) / 1e6 AS gap_seconds
FROM (
    SELECT station_id,
        row_number() OVER (PARTITION BY station_id ORDER BY observed_at DESC)::INT AS position,
        observed_at, num_bikes_available, num_docks_available
    FROM station_status_snapshots
    QUALIFY position <= 50
)
WINDOW in_time AS (PARTITION BY station_id ORDER BY observed_at)
