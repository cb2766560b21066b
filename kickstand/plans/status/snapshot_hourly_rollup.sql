SELECT station_id, timezone('UTC', date_trunc('hour', timezone('UTC', observed_at))) AS hour,
    count(*) AS reports,
    min(num_bikes_available) AS min_bikes, max(num_bikes_available) AS max_bikes,
    avg(num_bikes_available) AS avg_bikes, arg_max(num_bikes_available, observed_at) AS last_bikes,
    min(num_docks_available) AS min_docks, max(num_docks_available) AS max_docks,
    avg(num_docks_available) AS avg_docks, arg_max(num_docks_available, observed_at) AS last_docks
FROM station_status_snapshots
GROUP BY 1, 2
