-- Distances between the current stations that share a region or lie in nearby latitudes.
WITH located AS (FROM {{ current_stations }} WHERE abs(lat) <= 90 AND abs(lon) <= 180)
SELECT a.station_id AS here, b.station_id AS there, round(2 * 6371000 * asin(sqrt(
    sin(radians(b.lat - a.lat) / 2) ** 2
    + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2
)))::BIGINT AS metres
FROM located a
JOIN located b ON abs(a.lat - b.lat) < 0.01 OR a.region_id IS NOT DISTINCT FROM b.region_id
