SELECT timezone('UTC', date_trunc('minute', timezone('UTC', logged_at))) AS minute_start,
    count(*) FILTER (outcome = 'ok') AS attempted, count(*) FILTER (outcome = 'new') AS inserted,
    count(*) FILTER (outcome = 'tombstone') AS tombstones,
    count(*) FILTER (outcome = 'bad') AS rejected
FROM (
    SELECT logged_at, outcome FROM {{ status_deliveries }}
    UNION ALL SELECT ingested_at, 'new' FROM {{ inserted_reports }}
)
GROUP BY 1
