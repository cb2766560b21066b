WITH events AS (
    SELECT poll_id, 'polled' AS event FROM {{ good_polls }}
    UNION ALL SELECT poll_id, 'fetched' FROM {{ polled_records }}
    UNION ALL SELECT poll_id, 'published' FROM {{ changed_records }}
    UNION ALL SELECT poll_id, anomaly FROM {{ feed_station_anomalies }}
), counts AS (
    SELECT poll_id, count(*) FILTER (event = 'fetched') AS fetched,
        count(*) FILTER (event = 'published') AS published,
        count(*) FILTER (event = 'vanished') AS vanished
    FROM events
    GROUP BY poll_id
)
SELECT poll_id, feed_id, outcome, fetched, published, vanished,
    (fetched - published) / nullif(fetched, 0) AS saved_share
FROM {{ judged_polls }} LEFT JOIN counts USING (poll_id)
