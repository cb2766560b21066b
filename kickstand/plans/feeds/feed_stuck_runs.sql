SELECT feed_id, arg_min(poll_id, turn) AS first_poll_id, min(polled_at) AS started_at,
    max(polled_at) AS ended_at, count(*) AS poll_count,
    ended_at > started_at + INTERVAL 5 MINUTE AS too_stale
FROM (
    SELECT *, turn - row_number() OVER (PARTITION BY feed_id, body ORDER BY turn) AS run
    FROM {{ good_polls }}
)
GROUP BY feed_id, body, run
HAVING count(*) > 1
