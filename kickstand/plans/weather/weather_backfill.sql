SELECT observed_at, temperature_c, precipitation_mm,
    coalesce(min(loaded_at) OVER same_hour, min(fetched_at) OVER same_hour) AS loaded_at
FROM (FROM weather_hourly UNION ALL BY NAME FROM {{ weather_entries }})
WINDOW same_hour AS (PARTITION BY observed_at)
QUALIFY row_number() OVER (
    PARTITION BY observed_at ORDER BY fetched_at DESC NULLS LAST, fetch_id DESC, entry_no DESC
) = 1
