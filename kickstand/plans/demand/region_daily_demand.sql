WITH placed AS (
    FROM {{ movements }}
    LEFT JOIN stations ON short_name = station AND valid_from <= instant
        AND instant < coalesce(valid_to, 'infinity')
    QUALIFY row_number() OVER (PARTITION BY ride_id, departed ORDER BY id DESC) = 1
)
SELECT coalesce(region_id, '(none)') AS region_id, moved_at::DATE AS ride_date,
    sum(departed)::BIGINT AS departures, sum(arrived)::BIGINT AS arrivals,
    arrivals - departures AS net_flow, count(DISTINCT station) AS active_stations
FROM placed
GROUP BY 1, 2
