WITH steps AS MATERIALIZED (
    SELECT *, num_bikes_available AS bikes, lag(observed_at) OVER in_time AS previous_at,
        greatest(lag(bikes) OVER in_time - bikes::BIGINT, 0) AS fall
    FROM station_status_snapshots
    WINDOW in_time AS (PARTITION BY station_id ORDER BY observed_at)
)
SELECT this.station_id, this.observed_at, this.bikes,
    hour(timezone('America/New_York', this.observed_at))::INT AS hour_of_day,
    isodow(timezone('America/New_York', this.observed_at))::INT AS weekday,
    coalesce(sum(near.fall) FILTER (
        near.previous_at > this.observed_at - INTERVAL 30 MINUTE
        AND near.observed_at <= this.observed_at
    ), 0)::BIGINT AS bikes_lost_30m,
    bool_or(near.bikes <= 0) FILTER (near.observed_at > this.observed_at) AS label
FROM steps this
JOIN steps near ON near.station_id = this.station_id
    AND abs(epoch_us(near.observed_at) - epoch_us(this.observed_at)) <= 1800000000
WHERE this.is_installed AND this.is_renting AND this.bikes > 0
GROUP BY 1, 2, 3
