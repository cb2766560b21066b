WITH read AS (
    SELECT *,
        list_transform(cells, lambda cell: CASE
            WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d\.\d{1,3}')
            THEN try_cast(cell AS TIMESTAMP)
        END) AS times,
        list_transform(cells, lambda cell: CASE
            WHEN regexp_full_match(cell, '[-+.\deE]+') THEN try_cast(cell AS DOUBLE)
        END) AS numbers
    FROM {{ trip_line_cells }}
    WHERE line_no <> 1 AND line_text <> ''
)
SELECT file_name, file_year, file_month, cells[1] AS ride_id, cells[2] AS rideable_type,
    times[3] AS started_at, times[4] AS ended_at,
    cells[5] AS start_station_name, cells[6] AS start_station_id,
    cells[7] AS end_station_name, cells[8] AS end_station_id,
    numbers[9] AS start_lat, numbers[10] AS start_lng,
    numbers[11] AS end_lat, numbers[12] AS end_lng, cells[13] AS member_casual
FROM read
