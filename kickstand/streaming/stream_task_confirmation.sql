SELECT outbox_id, event.station_id, action, created_at,
    min(observed_at) FILTER (
        observed_at > created_at AND observed_at <= created_at + INTERVAL 60 MINUTE
        AND bike_count <= CASE action
            WHEN 'dropoff' THEN num_bikes_available WHEN 'pickup' THEN num_docks_available
        END
    ) AS confirmed_at
FROM {{ task_event_consumer }} event
LEFT JOIN {{ first_reports }} report ON report.station_id = event.station_id
GROUP BY ALL
