WITH needs AS (
    SELECT station_id, if(risk = 'empty', 'dropoff', 'pickup') AS action,
        ((floor((bikes_now + docks_now) / 2) - bikes_now) * if(risk = 'empty', 1, -1))::INT
            AS bike_count,
        'pending' AS status, {{ latest_ingest }} AS created_at
    FROM {{ station_risk_ranking }}
)
SELECT *, concat_ws(':', 'risk', epoch_us(created_at), action, station_id) AS idempotency_key
FROM needs
ANTI JOIN (FROM rebalance_tasks WHERE status IN ('pending', 'in_progress'))
    USING (station_id, action)
WHERE bike_count > 0
