SELECT * FROM stations
WHERE valid_to IS NULL
QUALIFY id = max(id) OVER (PARTITION BY station_id)
