SELECT * EXCLUDE (ingested_at, outcome)
FROM (
    FROM station_status_snapshots
    UNION ALL BY NAME FROM {{ status_message_decode }} WHERE outcome = 'ok'
)
QUALIFY row_number() OVER (
    PARTITION BY station_id ORDER BY observed_at DESC, log_offset NULLS FIRST
) = 1
