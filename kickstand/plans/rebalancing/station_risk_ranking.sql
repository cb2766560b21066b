WITH forecasts AS (
    SELECT *,
        if(is_renting, if(bikes_now <= 0, 0, bikes_now::BIGINT * 30 / bikes_lost), NULL) AS to_empty,
        if(is_returning, if(docks_now <= 0, 0, docks_now::BIGINT * 30 / docks_lost), NULL) AS to_full,
        least(to_empty, to_full) AS minutes_left
    FROM {{ station_outlook }} JOIN {{ current_stations }} USING (station_id)
    WHERE is_installed
)
SELECT row_number() OVER (ORDER BY minutes_left, station_id) AS position, station_id, name,
    region_id, if(to_empty = minutes_left, 'empty', 'full') AS risk, bikes_now, docks_now,
    minutes_left, if(minutes_left <= 30, 30, 60) AS horizon_minutes
FROM forecasts
WHERE minutes_left <= 60
