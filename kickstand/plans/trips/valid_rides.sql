SELECT * FROM {{ trip_csv_scan }}
WHERE ride_id IS NOT NULL AND member_casual IS NOT NULL AND ended_at >= started_at
