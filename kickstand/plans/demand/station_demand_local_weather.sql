WITH timed AS (
    SELECT *, least(
        timezone('America/New_York', hour),
        timezone('America/New_York', hour - INTERVAL 1 HOUR) + INTERVAL 1 HOUR
    ) AS hour_utc
    FROM {{ hourly_flow }}
)
SELECT station_id, hour, hour_utc, departures, arrivals, net_flow, temperature_c, precipitation_mm
FROM timed
LEFT JOIN weather_hourly ON observed_at >= hour_utc AND observed_at < hour_utc + INTERVAL 1 HOUR
QUALIFY row_number() OVER (PARTITION BY station_id, hour ORDER BY observed_at) = 1
