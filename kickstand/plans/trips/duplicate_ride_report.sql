WITH contents AS (
    SELECT ride_id, file_year * 100 + file_month AS archive, json_array(
        rideable_type, started_at, ended_at, start_station_id, start_station_name, end_station_id,
        end_station_name, start_lat, start_lng, end_lat, end_lng, member_casual
    )::VARCHAR AS content
    FROM (FROM {{ valid_rides }} UNION ALL BY NAME FROM trips)
)
SELECT filed.ride_id, count(*) AS copies, count(DISTINCT filed.content) AS versions,
    count(DISTINCT filed.archive) AS file_months, count(kept.ride_id) > 0 AS in_warehouse,
    bool_or(filed.content <> kept.content) AS differs_from_warehouse
FROM contents filed
LEFT JOIN contents kept ON kept.ride_id = filed.ride_id AND kept.archive IS NULL
WHERE filed.archive IS NOT NULL
GROUP BY filed.ride_id
HAVING copies > 1 OR in_warehouse
