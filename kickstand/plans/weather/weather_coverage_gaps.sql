WITH expected AS (
    SELECT month, unnest(range(month, month + INTERVAL 1 MONTH, INTERVAL 1 HOUR)) AS hour
    FROM (SELECT DISTINCT date_trunc('month', started_at)::TIMESTAMP AS month FROM trips)
), uncovered AS (
    SELECT *, hour - to_hours(row_number() OVER (ORDER BY hour)) AS run,
        (SELECT count(*) FROM trips WHERE date_trunc('hour', started_at) = hour) AS rides
    FROM expected
    WHERE hour NOT IN (
        SELECT date_trunc('hour', timezone('UTC', observed_at)) FROM weather_hourly
        WHERE temperature_c IS NOT NULL AND precipitation_mm IS NOT NULL
    )
)
SELECT timezone('UTC', min(hour)) AS gap_start,
    timezone('UTC', max(hour) + INTERVAL 1 HOUR) AS gap_end,
    count(*) AS gap_hours, sum(rides)::BIGINT AS trips_affected
FROM uncovered
GROUP BY month, run
