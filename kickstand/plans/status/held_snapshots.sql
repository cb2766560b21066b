-- Each snapshot with the microseconds from and until which it is the known state.
SELECT *, epoch_us(observed_at) AS since,
    least(lead(since) OVER (PARTITION BY station_id ORDER BY observed_at), since + 1200000000)
        AS until,
    is_installed AND is_renting AND num_bikes_available <= 0 AS is_empty,
    is_installed AND is_returning AND num_docks_available <= 0 AS is_full
FROM station_status_snapshots
