WITH cells AS (
    SELECT 'stg_trips' AS model,
        unnest(['ride_id', 'started_at', 'ended_at', 'rideable_type', 'member_casual']) AS name,
        unnest([ride_id, started_at::TEXT, ended_at::TEXT, rideable_type, member_casual]) AS cell
    FROM trips
    UNION ALL
    SELECT 'stg_station_status_snapshots', unnest(['station_id', 'observed_at']),
        unnest([station_id, observed_at::TEXT])
    FROM station_status_snapshots
    UNION ALL
    SELECT 'stg_weather_hourly', 'observed_at', observed_at::TEXT FROM weather_hourly
    UNION ALL
    SELECT 'station_hourly_demand', unnest(['station_id', 'hour', 'departures', 'arrivals']),
        unnest([station_id, hour::TEXT, departures::TEXT, arrivals::TEXT])
    FROM {{ station_hourly_demand }}
), counts AS (
    SELECT model AS counted_model, name, cell, count(*) AS copies FROM cells GROUP BY 1, 2, 3
), tests AS (
    SELECT model, unnest(names) AS column_name, test_name, accepted
    FROM (VALUES
        ('stg_trips', ['ride_id', 'started_at', 'ended_at', 'rideable_type', 'member_casual'],
            'not_null', NULL),
        ('stg_station_status_snapshots', ['station_id', 'observed_at'], 'not_null', NULL),
        ('stg_weather_hourly', ['observed_at'], 'not_null', NULL),
        ('station_hourly_demand', ['station_id', 'hour', 'departures', 'arrivals'],
            'not_null', NULL),
        ('stg_trips', ['ride_id'], 'unique', NULL),
        ('stg_weather_hourly', ['observed_at'], 'unique', NULL),
        ('stg_trips', ['rideable_type'], 'accepted_values', ['classic_bike', 'electric_bike']),
        ('stg_trips', ['member_casual'], 'accepted_values', ['member', 'casual'])
    ) declared(model, names, test_name, accepted)
)
SELECT model, column_name, test_name, count(copies) AS failures,
    coalesce(sum(copies), 0)::BIGINT AS failing_rows, failures = 0 AS passed
FROM tests
LEFT JOIN counts ON counted_model = model AND name = column_name AND CASE test_name
    WHEN 'not_null' THEN cell IS NULL
    WHEN 'unique' THEN cell IS NOT NULL AND copies > 1
    ELSE NOT list_contains(accepted, cell)
END
GROUP BY 1, 2, 3
