SELECT * FROM (
    SELECT * EXCLUDE (loaded_at) FROM trips
    UNION ALL BY NAME
    SELECT * EXCLUDE (file_year, file_month), file_year * 100 + file_month AS loaded_month
    FROM {{ trip_lake_build }}
    WHERE rideable_type IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY loaded_month DESC NULLS LAST) = 1
