WITH ingested AS {{ snapshot_ingest }}
FROM (WITH station_status_snapshots AS (FROM ingested) FROM {{ snapshot_hourly_rollup }})
