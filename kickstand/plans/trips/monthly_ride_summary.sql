SELECT date_trunc('month', started_at)::DATE AS ride_month, rideable_type, member_casual,
    count(*) AS rides, count(*) - count(end_station_id) AS undocked,
    undocked / rides AS undocked_share,
    count(*) FILTER (start_station_id = end_station_id) AS round_trips,
    avg(whole_seconds) FILTER (end_station_id IS NOT NULL) AS avg_docked_seconds
FROM {{ timed_trips }}
GROUP BY 1, 2, 3
