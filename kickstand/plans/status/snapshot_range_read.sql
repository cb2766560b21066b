SELECT *, timezone('UTC', observed_at)::DATE AS obs_date,
    if(obs_date + INTERVAL 31 DAY <= timezone('UTC', {{ latest_ingest }}), 'archive', 'live') AS tier
FROM station_status_snapshots
WHERE observed_at >= {{ latest_ingest }} - INTERVAL (35 * 24) HOUR
    AND observed_at < {{ latest_ingest }} - INTERVAL (21 * 24) HOUR
