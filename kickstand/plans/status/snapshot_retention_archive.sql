SELECT obs_date,
    if(obs_date + INTERVAL 31 DAY <= timezone('UTC', {{ latest_ingest }}), 'archive', 'live')
        AS tier,
    count(*) AS row_count, count(DISTINCT station_id) AS station_count,
    min(observed_at) AS first_observed_at, max(observed_at) AS last_observed_at
FROM (SELECT *, timezone('UTC', observed_at)::DATE AS obs_date FROM station_status_snapshots)
GROUP BY obs_date
