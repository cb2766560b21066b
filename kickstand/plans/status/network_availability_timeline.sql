WITH ticks AS (
    SELECT *, make_timestamptz((epoch_us(observed_at) // 900000000 + unnest([0, 1, 2])) * 900000000)
        AS tick
    FROM station_status_snapshots
), states AS (
    FROM ticks
    WHERE observed_at <= tick AND tick < observed_at + INTERVAL 20 MINUTE
    QUALIFY observed_at = max(observed_at) OVER (PARTITION BY station_id, tick)
)
SELECT tick, coalesce(region_id, '(none)') AS region_id, count(*) AS station_count,
    sum(num_bikes_available)::BIGINT AS bikes, sum(num_ebikes_available)::BIGINT AS ebikes,
    sum(num_docks_available)::BIGINT AS docks,
    count(*) FILTER (num_bikes_available <= 0) AS empty_stations,
    count(*) FILTER (num_docks_available <= 0) AS full_stations
FROM states LEFT JOIN {{ current_stations }} USING (station_id)
WHERE is_installed
GROUP BY 1, 2
