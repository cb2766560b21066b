WITH owners AS {{ trip_number_owners }},
steps AS (
    SELECT station_id, lag(observed_at) OVER in_time AS from_at, observed_at AS to_at,
        num_bikes_available::BIGINT - lag(num_bikes_available) OVER in_time AS bike_change
    FROM station_status_snapshots
    WHERE station_id IN (SELECT station_id FROM owners)
    WINDOW in_time AS (PARTITION BY station_id ORDER BY observed_at)
    QUALIFY is_installed AND lag(is_installed) OVER in_time
        AND to_at <= from_at + INTERVAL 20 MINUTE
)
SELECT steps.*, coalesce(sum(departed), 0)::BIGINT AS departures,
    coalesce(sum(arrived), 0)::BIGINT AS arrivals,
    bike_change + departures - arrivals AS unexplained
FROM steps
LEFT JOIN (FROM {{ movements }} JOIN owners USING (station)) moved
    ON moved.station_id = steps.station_id AND instant > from_at AND instant <= to_at
GROUP BY 1, 2, 3, 4
HAVING abs(unexplained) >= 5
