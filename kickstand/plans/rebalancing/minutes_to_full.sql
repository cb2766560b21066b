SELECT row_number() OVER (ORDER BY docks_now / docks_lost NULLS LAST, station_id)::INT AS position,
    station_id, docks_now, -docks_lost / 30 AS drain_per_min,
    docks_now / -drain_per_min AS minutes_to_full
FROM {{ station_outlook }}
QUALIFY position <= 50
