SELECT id, event_type, created_at, coalesce(outbox.published_at, min(logged_at)) AS published_at,
    outbox.published_at IS NULL AND count(logged_at) > 0 AS newly_marked
FROM outbox
LEFT JOIN topic_messages
    ON msg_key = id::VARCHAR AND topic = 'rebalance.tasks' AND msg_value IS NOT NULL
GROUP BY id, event_type, created_at, outbox.published_at
