WITH days AS (
    SELECT *, timezone('UTC', observed_at)::DATE + unnest([0, 1]) AS obs_date
    FROM {{ held_snapshots }}
), pieces AS (
    SELECT *,
        (least(until, epoch_us(obs_date + 1)) - greatest(since, epoch_us(obs_date))) / 1e6 AS held
    FROM days
)
SELECT station_id, obs_date, sum(held) AS known_seconds,
    sum(if(is_installed AND is_renting, 0, held)) AS closed_seconds,
    sum(if(is_empty, held, 0)) AS empty_seconds, sum(if(is_full, held, 0)) AS full_seconds,
    sum(held * num_bikes_available) / sum(held) AS avg_bikes
FROM pieces
WHERE held > 0
GROUP BY 1, 2
