WITH windowed AS (
    SELECT station_id, observed_at, num_bikes_available AS bikes,
        make_timestamptz((last_reported // 300 + unnest(range(1, 7))) * 300000000) AS window_end
    FROM {{ first_reports }}
), steps AS (
    SELECT *, lag(bikes) OVER (PARTITION BY station_id, window_end ORDER BY observed_at) - bikes
        AS fall
    FROM windowed
)
SELECT station_id, window_end, arg_max(bikes, observed_at) AS bikes_now,
    sum(greatest(fall, 0))::BIGINT AS bikes_lost, 30 * bikes_now / bikes_lost AS minutes_to_empty
FROM steps
GROUP BY 1, 2
HAVING bikes_lost > 0 AND bikes_lost >= bikes_now
