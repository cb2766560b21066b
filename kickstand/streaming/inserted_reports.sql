SELECT * FROM {{ first_reports }} ANTI JOIN station_status_snapshots USING (station_id, observed_at)
