WITH leaving AS (
    SELECT start_station_id AS station_id, date_trunc('hour', started_at) AS hour, count(*) AS rides
    FROM trips WHERE start_station_id IS NOT NULL GROUP BY 1, 2
), coming AS (
    SELECT end_station_id AS station_id, date_trunc('hour', ended_at) AS hour, count(*) AS rides
    FROM trips WHERE end_station_id IS NOT NULL GROUP BY 1, 2
)
SELECT station_id, hour, coalesce(leaving.rides, 0) AS departures,
    coalesce(coming.rides, 0) AS arrivals, arrivals - departures AS net_flow
FROM leaving FULL JOIN coming USING (station_id, hour)
