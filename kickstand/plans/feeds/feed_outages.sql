WITH followed AS (
    SELECT *,
        first_value(if(outcome = 'ok', poll_id, NULL) IGNORE NULLS) OVER later AS next_good_poll,
        first_value(if(outcome = 'ok', polled_at, NULL) IGNORE NULLS) OVER later AS recovered_at
    FROM {{ judged_polls }}
    WINDOW later AS (
        PARTITION BY feed_id ORDER BY polled_at, poll_id
        ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
    )
)
SELECT feed_id, first(poll_id ORDER BY polled_at, poll_id) AS first_poll_id,
    first(outcome ORDER BY polled_at, poll_id) AS first_outcome, min(polled_at) AS started_at,
    recovered_at, count(*) AS failed_polls
FROM followed
WHERE outcome <> 'ok'
GROUP BY feed_id, next_good_poll, recovered_at
