SELECT max(ingested_at) FROM station_status_snapshots
