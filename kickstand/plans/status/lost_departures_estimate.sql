WITH hours AS (
    SELECT *, unnest(range(
        epoch_us(date_trunc('hour', started_at)), epoch_us(ended_at), 3600000000
    )) AS hour_start
    FROM {{ dockout_episodes }}
    WHERE kind = 'empty'
), pieces AS (
    SELECT station_id, short_name, started_at,
        timezone('America/New_York', make_timestamptz(hour_start)) AS local_hour,
        least(epoch_us(ended_at), hour_start + 3600000000)
            - greatest(epoch_us(started_at), hour_start) AS micros
    FROM hours LEFT JOIN {{ current_stations }} USING (station_id)
)
SELECT pieces.station_id, count(DISTINCT started_at) AS episodes,
    sum(micros) / 1e6 AS empty_seconds,
    sum(micros / 3.6e9 * coalesce(avg_departures, 0)) AS lost_departures
FROM pieces
LEFT JOIN {{ station_weekly_profile }} usual ON usual.station_id = short_name
    AND weekday = isodow(local_hour) AND hour_of_day = hour(local_hour)
GROUP BY 1
