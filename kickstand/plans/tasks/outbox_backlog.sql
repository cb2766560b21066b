SELECT event_type, event_type = 'rebalance_task.created' AS routable, count(*) AS event_count,
    count(*) - count(published_at) AS pending,
    min(created_at) FILTER (published_at IS NULL) AS oldest_pending_at,
    avg(delay) AS avg_delay_seconds, max(delay) AS max_delay_seconds
FROM (SELECT *, (epoch_us(published_at) - epoch_us(created_at)) / 1e6 AS delay FROM outbox)
GROUP BY event_type
