WITH marked AS (
    SELECT *, last_reported - lag(last_reported) OVER (PARTITION BY station_id ORDER BY observed_at)
        AS silence
    FROM {{ first_reports }}
), numbered AS (
    SELECT *, count(*) FILTER (silence > 1200) OVER (PARTITION BY station_id ORDER BY observed_at)
        AS nth
    FROM marked
)
SELECT station_id, min(observed_at) AS first_at, max(observed_at) AS last_at, count(*) AS reports,
    lead(max(silence)) OVER (PARTITION BY station_id ORDER BY nth) AS silent_seconds
FROM numbered
GROUP BY station_id, nth
