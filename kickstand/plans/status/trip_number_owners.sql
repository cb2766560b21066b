SELECT short_name AS station, arg_max(station_id, id) AS station_id
FROM stations
WHERE valid_to IS NULL AND short_name IS NOT NULL
GROUP BY 1
