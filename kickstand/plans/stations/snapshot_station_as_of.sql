SELECT report.station_id, observed_at, num_bikes_available, id AS version_id, name, short_name,
    capacity, region_id, if(capacity > 0, num_bikes_available / capacity, NULL) AS fill_ratio
FROM station_status_snapshots report
LEFT JOIN stations ON stations.station_id = report.station_id
    AND valid_from <= observed_at AND observed_at < coalesce(valid_to, 'infinity')
QUALIFY row_number() OVER (PARTITION BY report.station_id, observed_at ORDER BY id DESC) = 1
