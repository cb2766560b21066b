-- What the relay publishes. `msg_value` is equal as JSON, not as text.
SELECT id AS outbox_id, 'rebalance.tasks' AS topic, id::VARCHAR AS msg_key, event_type,
    aggregate_type, aggregate_id,
    replace(strftime(timezone('UTC', created_at), '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '')
        AS created_at_text,
    json_object(
        'outbox_id', id, 'event_type', event_type, 'aggregate_type', aggregate_type,
        'aggregate_id', aggregate_id, 'payload', try_cast(payload AS JSON),
        'created_at', created_at_text
    )::VARCHAR AS msg_value
FROM outbox
WHERE published_at IS NULL AND event_type = 'rebalance_task.created'
