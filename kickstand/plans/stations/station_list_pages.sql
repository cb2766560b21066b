SELECT *, CASE WHEN page_no < max(page_no) OVER ()
    THEN translate(base64(encode(max(station_id) OVER (PARTITION BY page_no))), '+/', '-_')
END AS next_cursor
FROM (
    SELECT station_id, name, short_name, lat, lon, capacity, region_id,
        (row_number() OVER (ORDER BY station_id) + 49) // 50 AS page_no
    FROM {{ current_stations }}
)
