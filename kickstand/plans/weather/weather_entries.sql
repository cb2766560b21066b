WITH lists AS (
    SELECT * EXCLUDE (body), json_extract(body, '$.hourly.time[*]') AS times,
        json_extract(body, '$.hourly.temperature_2m[*]') AS temperatures,
        json_extract(body, '$.hourly.precipitation[*]') AS rains
    FROM weather_fetches
    WHERE json_valid(body)
), entries AS (
    SELECT *, unnest(range(1, least(len(times), len(temperatures), len(rains)) + 1)) AS entry_no
    FROM lists
)
SELECT fetch_id, fetch_year, fetch_month, fetched_at, entry_no,
    timezone('UTC', try_strptime(times[entry_no]::VARCHAR, '"%Y-%m-%dT%H:%M"')) AS observed_at,
    try_cast(temperatures[entry_no]::VARCHAR AS DOUBLE) AS temperature_c,
    try_cast(rains[entry_no]::VARCHAR AS DOUBLE) AS precipitation_mm
FROM entries
WHERE observed_at IS NOT NULL AND length(times[entry_no]::VARCHAR) = 18
