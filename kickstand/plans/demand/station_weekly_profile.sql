WITH days AS (SELECT DISTINCT started_at::DATE AS day FROM trips),
weekdays AS (SELECT isodow(day)::INT AS weekday, count(*) AS day_count FROM days GROUP BY 1)
SELECT station_id, weekday, hour(hour)::INT AS hour_of_day, day_count,
    sum(departures) / day_count AS avg_departures, sum(arrivals) / day_count AS avg_arrivals,
    sum(net_flow) / day_count AS avg_net_flow, max(departures) AS max_departures
FROM {{ hourly_flow }} JOIN weekdays ON weekday = isodow(hour)
WHERE hour::DATE IN (FROM days)
GROUP BY 1, 2, 3, 4
