WITH held AS {{ held_snapshots }},
marked AS (
    SELECT *, since IS DISTINCT FROM lag(until) OVER (PARTITION BY station_id, kind ORDER BY since)
        AS opens
    FROM (
        SELECT *, 'empty' AS kind FROM held WHERE is_empty
        UNION ALL SELECT *, 'full' FROM held WHERE is_full
    )
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY station_id, kind ORDER BY since) AS episode
    FROM marked
)
SELECT station_id, kind, min(observed_at) AS started_at, make_timestamptz(max(until)) AS ended_at,
    sum(until - since) / 1e6 AS duration_seconds, count(*) AS reports
FROM numbered
GROUP BY station_id, kind, episode
