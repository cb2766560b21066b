SELECT station_id, observed_at, count(log_offset) AS message_count,
    count(DISTINCT content) AS versions, bool_or(log_offset IS NULL) AS was_stored,
    first(num_bikes_available ORDER BY log_offset NULLS FIRST) AS kept_bikes,
    arg_max(num_bikes_available, log_offset) AS latest_bikes
FROM (
    SELECT *, concat_ws(',', *COLUMNS('^(num|is)_')) AS content
    FROM (
        FROM {{ status_message_decode }} WHERE outcome = 'ok'
        UNION ALL BY NAME FROM station_status_snapshots
    )
)
GROUP BY 1, 2
HAVING versions > 1
