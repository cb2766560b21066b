SELECT row_number() OVER (ORDER BY bikes_now / bikes_lost NULLS LAST, station_id)::INT AS position,
    station_id, bikes_now, -bikes_lost / 30 AS drain_per_min,
    bikes_now / -drain_per_min AS minutes_to_empty
FROM {{ station_outlook }}
QUALIFY position <= 50
