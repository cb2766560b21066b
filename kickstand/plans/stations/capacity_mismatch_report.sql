SELECT version_id, station_id, capacity, count(*) AS reports,
    count(*) FILTER (excess <> 0) AS mismatches, min(excess) AS min_excess,
    max(excess) AS max_excess, max(observed_at) FILTER (excess <> 0) AS last_mismatch_at
FROM (
    SELECT *, num_bikes_available::BIGINT + num_bikes_disabled + num_docks_available
        + num_docks_disabled - capacity AS excess
    FROM station_status_snapshots
    JOIN {{ snapshot_station_as_of }} USING (station_id, observed_at, num_bikes_available)
    WHERE is_installed AND capacity IS NOT NULL
)
GROUP BY 1, 2, 3
HAVING mismatches > 0
