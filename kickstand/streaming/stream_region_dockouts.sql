WITH station_status_snapshots AS MATERIALIZED {{ first_reports }}
SELECT coalesce(region_id, '(none)') AS region_id,
    make_timestamptz(last_reported // 600 * 600000000) AS window_start,
    count(*) AS reports, count(DISTINCT station_id) AS station_count,
    count(DISTINCT station_id) FILTER (is_installed AND is_renting AND num_bikes_available <= 0)
        AS empty_stations,
    count(DISTINCT station_id) FILTER (is_installed AND is_returning AND num_docks_available <= 0)
        AS full_stations
FROM station_status_snapshots
JOIN {{ snapshot_station_as_of }} USING (station_id, observed_at, num_bikes_available)
GROUP BY 1, 2
