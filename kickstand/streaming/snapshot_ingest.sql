FROM station_status_snapshots UNION ALL FROM {{ inserted_reports }}
