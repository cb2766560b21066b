WITH joined AS (
    SELECT msg_key, id, published_at, count(DISTINCT log_offset) AS deliveries,
        min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at
    FROM (SELECT *, id::VARCHAR AS msg_key FROM outbox)
    FULL JOIN (
        FROM topic_messages
        WHERE topic = 'rebalance.tasks' AND msg_key IS NOT NULL AND msg_value IS NOT NULL
    ) USING (msg_key)
    GROUP BY 1, 2, 3
)
SELECT msg_key,
    CASE
        WHEN id IS NULL THEN 'orphan'
        WHEN published_at IS NOT NULL AND deliveries = 0 THEN 'lost'
        WHEN published_at IS NULL AND deliveries > 0 THEN 'unmarked'
        WHEN deliveries > 1 THEN 'duplicate'
    END AS finding,
    deliveries, first_logged_at, last_logged_at
FROM joined
WHERE finding IS NOT NULL
