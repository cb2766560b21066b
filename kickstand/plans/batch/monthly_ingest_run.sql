WITH runs AS (
    FROM (
        SELECT file_year AS run_year, file_month AS run_month FROM trip_csv_lines
        UNION SELECT fetch_year, fetch_month FROM weather_fetches
    )
    WHERE run_year >= 2013 AND run_month BETWEEN 1 AND 12
), rides AS (
    SELECT run_year, run_month, rideable_type IS NOT NULL AS loadable,
        ride_id IN (SELECT ride_id FROM trips)
            OR count(rideable_type) OVER (PARTITION BY ride_id ORDER BY run_year, run_month) > 1
            AS known
    FROM {{ trip_lake_build }} JOIN runs ON file_year = run_year AND file_month = run_month
)
SELECT run_year, run_month, count(loadable) AS cleaned,
    count(*) FILTER (NOT loadable) AS set_aside, count(*) FILTER (loadable) AS loaded,
    count(*) FILTER (loadable AND known) AS deleted,
    (SELECT count(*) FROM trips)
        + (sum(loaded - deleted) OVER (ORDER BY run_year, run_month))::BIGINT AS trips_after,
    (
        SELECT count(*) FROM {{ weather_entries }}
        WHERE fetch_year = run_year AND fetch_month = run_month
    ) AS weather_rows
FROM runs LEFT JOIN rides USING (run_year, run_month)
GROUP BY run_year, run_month
