WITH moved AS {{ movements }},
named AS (
    SELECT station, station_name FROM moved
    WHERE station_name IS NOT NULL
    GROUP BY station, station_name
    QUALIFY row_number() OVER (PARTITION BY station ORDER BY count(*) DESC, station_name) = 1
), used AS (
    SELECT station, sum(departed)::BIGINT AS departures, sum(arrived)::BIGINT AS arrivals,
        (SELECT count(*) FROM stations WHERE short_name = station) AS all_rows,
        (SELECT count(*) FROM stations WHERE short_name = station AND valid_to IS NULL) AS open_rows
    FROM moved
    GROUP BY station
)
SELECT station AS trip_station_id,
    if(open_rows > 1, 'ambiguous', if(all_rows > 0, 'former', 'unknown')) AS reason,
    departures, arrivals, station_name AS common_name
FROM used LEFT JOIN named USING (station)
WHERE open_rows <> 1
