SELECT row_number() OVER (ORDER BY created_at, id)::INT AS position, * EXCLUDE (published_at),
    if(event_type = 'rebalance_task.created', 'rebalance.tasks', NULL) AS topic
FROM outbox
WHERE published_at IS NULL
QUALIFY position <= 100
