WITH hours AS (
    SELECT unnest(range(day, day + INTERVAL 1 DAY, INTERVAL 1 HOUR)) AS hour
    FROM (SELECT DISTINCT started_at::DATE::TIMESTAMP AS day FROM trips)
), ridden AS (
    SELECT hour, count(ride_id) AS started,
        avg(started) OVER (PARTITION BY isodow(hour), hour(hour)) AS expected,
        least(
            timezone('America/New_York', hour),
            timezone('America/New_York', hour - INTERVAL 1 HOUR) + INTERVAL 1 HOUR
        ) AS hour_utc
    FROM hours LEFT JOIN trips ON date_trunc('hour', started_at) = hour
    GROUP BY hour
), measured AS (
    FROM ridden
    JOIN weather_hourly ON observed_at >= hour_utc AND observed_at < hour_utc + INTERVAL 1 HOUR
    QUALIFY row_number() OVER (PARTITION BY hour ORDER BY observed_at) = 1
)
SELECT precipitation_mm > 0 AS wet, (floor(temperature_c / 5) * 5)::INT AS temperature_band,
    count(*) AS hour_count, sum(started)::BIGINT AS rides,
    rides / nullif(sum(expected), 0) AS demand_index
FROM measured
WHERE temperature_c IS NOT NULL AND precipitation_mm IS NOT NULL
GROUP BY 1, 2
