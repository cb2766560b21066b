WITH topic_messages AS (
    SELECT row_number() OVER (ORDER BY polled_at, poll_id) AS log_offset, 'station.status' AS topic,
        polled_at AS logged_at, record::VARCHAR AS msg_value
    FROM {{ changed_records }}
)
FROM {{ inserted_reports }}
