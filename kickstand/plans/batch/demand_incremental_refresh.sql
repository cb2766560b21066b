SELECT station_id, hour, fresh.* EXCLUDE (station_id, hour), CASE
    WHEN stale.departures IS NULL THEN 'insert'
    WHEN fresh.departures IS NULL THEN 'delete'
    ELSE 'update'
END AS change_type
FROM {{ station_hourly_demand }} stale
FULL JOIN {{ raw_to_demand_refresh }} fresh USING (station_id, hour)
WHERE (stale.departures, stale.arrivals, stale.temperature_c, stale.precipitation_mm)
    IS DISTINCT FROM (fresh.departures, fresh.arrivals, fresh.temperature_c, fresh.precipitation_mm)
