WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY valid_from, id) AS nth,
        abs(lat) <= 90 AND abs(lon) <= 180 AS located
    FROM stations
)
SELECT b.id AS version_id, b.station_id, b.valid_from AS changed_at,
    concat_ws(',',
        if(a.name IS DISTINCT FROM b.name, 'name', NULL),
        if(a.short_name IS DISTINCT FROM b.short_name, 'short_name', NULL),
        if(a.lat IS DISTINCT FROM b.lat, 'lat', NULL),
        if(a.lon IS DISTINCT FROM b.lon, 'lon', NULL),
        if(a.capacity IS DISTINCT FROM b.capacity, 'capacity', NULL),
        if(a.region_id IS DISTINCT FROM b.region_id, 'region_id', NULL)
    ) AS changed_fields,
    a.name AS old_name, b.name AS new_name, b.capacity - a.capacity AS capacity_change,
    CASE WHEN a.located AND b.located THEN round(2 * 6371000 * asin(sqrt(
        sin(radians(b.lat - a.lat) / 2) ** 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2
    )))::BIGINT END AS moved_metres
FROM numbered a JOIN numbered b ON b.station_id = a.station_id AND b.nth = a.nth + 1
