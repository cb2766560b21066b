-- What the change feed publishes. `msg_value` is equal as JSON, not as text.
SELECT feed_id, poll_id, station_id, tracked[1] AS num_bikes_available,
    tracked[2] AS num_docks_available, tracked[3] AS last_reported, record::VARCHAR AS msg_value
FROM {{ changed_records }}
