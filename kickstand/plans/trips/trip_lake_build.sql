SELECT * FROM {{ valid_rides }}
QUALIFY row_number() OVER (
    PARTITION BY file_year, file_month, ride_id
    ORDER BY rideable_type, started_at, ended_at, start_station_name, start_station_id,
        end_station_name, end_station_id, start_lat, start_lng, end_lat, end_lng, member_casual
) = 1
