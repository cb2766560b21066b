WITH trials AS (
    SELECT *, 30 * bikes::BIGINT <= alert_minutes * bikes_lost_30m AS alert
    FROM (SELECT *, unnest([30, 60]) AS alert_minutes FROM {{ stock_features }})
    WHERE label IS NOT NULL
)
SELECT alert_minutes, hour_of_day, count(*) FILTER (alert AND label) AS true_pos,
    count(*) FILTER (alert AND NOT label) AS false_pos,
    count(*) FILTER (NOT alert AND label) AS false_neg,
    count(*) FILTER (NOT alert AND NOT label) AS true_neg,
    true_pos / nullif(true_pos + false_pos, 0) AS alert_precision,
    true_pos / nullif(true_pos + false_neg, 0) AS alert_recall
FROM trials
GROUP BY 1, 2
