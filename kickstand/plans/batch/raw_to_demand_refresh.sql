WITH loaded AS {{ trip_warehouse_load }}, backfilled AS {{ weather_backfill }}
FROM (
    WITH trips AS (FROM loaded), weather_hourly AS (FROM backfilled)
    FROM {{ station_hourly_demand }}
)
