SELECT * EXCLUDE (log_offset, logged_at, outcome), logged_at AS ingested_at
FROM {{ status_deliveries }}
WHERE outcome = 'ok'
QUALIFY row_number() OVER (PARTITION BY station_id, observed_at ORDER BY log_offset) = 1
