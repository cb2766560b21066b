WITH RECURSIVE links AS MATERIALIZED (FROM {{ station_distances }} WHERE metres <= 350),
reachable(station_id, other) AS (
    SELECT station_id, station_id FROM {{ current_stations }}
    UNION
    SELECT station_id, there FROM reachable JOIN links ON here = other
)
SELECT reachable.station_id, min(other) AS zone_id, count(*) AS zone_stations,
    coalesce(sum(capacity), 0)::BIGINT AS zone_capacity
FROM reachable JOIN {{ current_stations }} member ON member.station_id = other
GROUP BY 1
