SELECT ride_id, rideable_type, started_at, ended_at,
    try_cast(whole_seconds AS INT) AS duration_seconds,
    start_station_id, start_station_name, end_station_id, end_station_name,
    start_lat, start_lng, end_lat, end_lng, member_casual
FROM {{ timed_trips }}
