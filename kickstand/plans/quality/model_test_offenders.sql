-- The mart is grouped by its tested columns and counts rows, so only a null time can fail it.
WITH suspects(model, column_name, test_name, value) AS (
    SELECT 'stg_trips', 'ride_id', 'unique', ride_id FROM trips WHERE ride_id IS NOT NULL
    UNION ALL SELECT 'stg_weather_hourly', 'observed_at', 'unique', observed_at::TIMESTAMP::VARCHAR
    FROM weather_hourly WHERE observed_at IS NOT NULL
    UNION ALL SELECT 'stg_trips', 'rideable_type', 'accepted_values', rideable_type
    FROM trips WHERE rideable_type NOT IN ('classic_bike', 'electric_bike')
    UNION ALL SELECT 'stg_trips', 'member_casual', 'accepted_values', member_casual
    FROM trips WHERE member_casual NOT IN ('member', 'casual')
    UNION ALL SELECT 'stg_trips', unnest([
        if(ride_id IS NULL, 'ride_id', NULL), if(started_at IS NULL, 'started_at', NULL),
        if(ended_at IS NULL, 'ended_at', NULL), if(rideable_type IS NULL, 'rideable_type', NULL),
        if(member_casual IS NULL, 'member_casual', NULL)
    ]), 'not_null', NULL FROM trips
    UNION ALL SELECT 'stg_station_status_snapshots', unnest([
        if(station_id IS NULL, 'station_id', NULL), if(observed_at IS NULL, 'observed_at', NULL)
    ]), 'not_null', NULL FROM station_status_snapshots
    UNION ALL SELECT 'stg_weather_hourly', 'observed_at', 'not_null', NULL
    FROM weather_hourly WHERE observed_at IS NULL
    UNION ALL SELECT 'station_hourly_demand', 'hour', 'not_null', NULL
    FROM (SELECT DISTINCT station FROM {{ movements }} WHERE moved_at IS NULL)
)
SELECT *, count(*) AS row_count
FROM suspects
WHERE column_name IS NOT NULL
GROUP BY ALL
HAVING test_name <> 'unique' OR count(*) > 1
