SELECT hour, temperature_c, precipitation_mm
FROM (SELECT *, date_trunc('hour', timezone('UTC', observed_at)) AS hour FROM weather_hourly)
QUALIFY row_number() OVER (PARTITION BY hour ORDER BY observed_at) = 1
