SELECT feed_id, time_bucket(INTERVAL 5 MINUTE, polled_at) AS window_start, count(*) AS polls,
    count(*) FILTER (outcome = 'http_error') AS http_errors,
    count(*) FILTER (outcome LIKE 'bad%') AS unreadable,
    max(polled_at) FILTER (outcome = 'ok') AS last_good_at
FROM {{ judged_polls }}
GROUP BY 1, 2
