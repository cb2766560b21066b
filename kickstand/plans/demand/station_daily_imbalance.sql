SELECT station AS station_id, moved_at::DATE AS ride_date, sum(departed)::BIGINT AS departures,
    sum(arrived)::BIGINT AS arrivals, arrivals - departures AS net_flow,
    greatest(-min(balance), 0)::BIGINT AS bikes_needed,
    greatest(max(balance), 0)::BIGINT AS docks_needed
FROM (
    SELECT *, sum(arrived - departed) OVER (
        PARTITION BY station, moved_at::DATE ORDER BY moved_at
    ) AS balance
    FROM {{ movements }}
)
GROUP BY 1, 2
