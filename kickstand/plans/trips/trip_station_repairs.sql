WITH used AS (
    SELECT station AS trip_station_id, sum(departed)::BIGINT AS departures,
        sum(arrived)::BIGINT AS arrivals
    FROM {{ movements }} ANTI JOIN stations ON short_name = station
    GROUP BY station
)
SELECT trip_station_id, short_name, station_id, departures, arrivals
FROM used
JOIN (FROM stations WHERE valid_to IS NULL QUALIFY id = max(id) OVER (PARTITION BY short_name))
    ON trip_station_id = rtrim(rtrim(short_name, '0'), '.')
WHERE short_name SIMILAR TO '[0-9]+[.][0-9]*0'
QUALIFY count(*) OVER (PARTITION BY trip_station_id) = 1
