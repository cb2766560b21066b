WITH minutes AS (
    SELECT msg_key AS station_id, date_trunc('minute', logged_at) AS minute,
        max(logged_at) AS last_heard_at
    FROM topic_messages
    WHERE topic = 'station.status' AND msg_key IS NOT NULL
    GROUP BY 1, 2
)
SELECT station_id, last_heard_at, minute + INTERVAL 21 MINUTE AS overdue_at
FROM minutes
QUALIFY overdue_at <= least(
    lead(minute) OVER (PARTITION BY station_id ORDER BY minute),
    max(last_heard_at) OVER () - INTERVAL 5 MINUTE
)
