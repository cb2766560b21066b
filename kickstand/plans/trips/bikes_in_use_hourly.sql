WITH rides AS (FROM trips WHERE ended_at > started_at),
hours AS (SELECT date_trunc('hour', started_at) AS hour, count(*) AS started FROM rides GROUP BY 1),
levels AS (
    SELECT moment, (sum(sum(change)) OVER (ORDER BY moment))::BIGINT AS in_use
    FROM (
        SELECT started_at AS moment, 1 AS change FROM rides
        UNION ALL SELECT ended_at, -1 FROM rides
        UNION ALL SELECT hour, 0 FROM hours
    )
    GROUP BY moment
)
SELECT hour, started, arg_min(in_use, moment) AS in_use_at_start, max(in_use) AS peak_in_use,
    first(moment ORDER BY in_use DESC, moment) AS peak_at
FROM hours JOIN levels ON date_trunc('hour', moment) = hour
GROUP BY hour, started
