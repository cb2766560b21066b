SELECT *, row_number() OVER (PARTITION BY feed_id ORDER BY polled_at, poll_id) AS turn
FROM {{ judged_polls }}
WHERE outcome = 'ok'
