SELECT ride_id, rideable_type, ride.station_id, observed_at, num_bikes_available,
    num_ebikes_available, (epoch_us(instant) - epoch_us(observed_at)) / 1e6 AS age_seconds
FROM (FROM {{ movements }} JOIN {{ trip_number_owners }} USING (station) WHERE departed = 1) ride
ASOF JOIN station_status_snapshots report
    ON report.station_id = ride.station_id AND instant >= observed_at
WHERE age_seconds < 1200
