SELECT *, row_number() OVER (ORDER BY hour)::INT AS position
FROM {{ station_hourly_demand }}
WHERE station_id = (
    SELECT start_station_id FROM trips WHERE start_station_id IS NOT NULL
    GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
)
