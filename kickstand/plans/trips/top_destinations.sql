WITH routes AS (
    SELECT start_station_id AS origin, end_station_id AS destination, count(*) AS rides
    FROM trips
    WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT there.origin AS start_station_id,
    row_number() OVER (
        PARTITION BY there.origin ORDER BY there.rides DESC, there.destination
    )::INT AS position,
    there.destination AS end_station_id, there.rides,
    there.rides / sum(there.rides) OVER (PARTITION BY there.origin) AS share,
    coalesce(back.rides, 0) AS return_rides, there.rides - return_rides AS net_outflow
FROM routes there
LEFT JOIN routes back ON back.origin = there.destination AND back.destination = there.origin
QUALIFY position <= 3
