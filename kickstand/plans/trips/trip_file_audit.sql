WITH files AS (
    SELECT file_name, bool_or(line_no = 1 AND cells IS NOT DISTINCT FROM [
        'ride_id', 'rideable_type', 'started_at', 'ended_at', 'start_station_name',
        'start_station_id', 'end_station_name', 'end_station_id', 'start_lat', 'start_lng',
        'end_lat', 'end_lng', 'member_casual'
    ]) AS header_ok
    FROM {{ trip_line_cells }}
    GROUP BY file_name
), judged AS (
    SELECT *, CASE
        WHEN ride_id IS NULL THEN 'id'
        WHEN started_at IS NULL OR ended_at IS NULL THEN 'time'
        WHEN member_casual IS NULL THEN 'rider'
        WHEN ended_at < started_at THEN 'order'
        ELSE 'valid'
    END AS fate
    FROM {{ typed_trip_lines }}
)
SELECT file_name, header_ok, count(fate) AS data_rows,
    count(*) FILTER (fate = 'id') AS missing_id,
    count(*) FILTER (fate = 'time') AS bad_time,
    count(*) FILTER (fate = 'rider') AS missing_rider,
    count(*) FILTER (fate = 'order') AS end_before_start,
    count(*) FILTER (fate = 'valid') AS valid_rows,
    count(*) FILTER (fate = 'valid' AND rideable_type IS NULL) AS missing_type,
    count(*) FILTER (fate = 'valid' AND end_station_id IS NULL) AS undocked,
    count(*) FILTER (
        fate = 'valid' AND (year(started_at) <> file_year OR month(started_at) <> file_month)
    ) AS outside_month
FROM files LEFT JOIN judged USING (file_name)
GROUP BY file_name, header_ok
