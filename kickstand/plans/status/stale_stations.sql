SELECT station_id, name, region_id, max(observed_at) AS last_observed_at,
    arg_max(num_bikes_available, observed_at) AS last_bikes,
    (epoch_us({{ latest_ingest }}) - epoch_us(max(observed_at))) // 1000000 AS silent_seconds
FROM {{ current_stations }} LEFT JOIN station_status_snapshots USING (station_id)
GROUP BY 1, 2, 3
HAVING last_observed_at IS NULL OR last_observed_at < {{ latest_ingest }} - INTERVAL 20 MINUTE
