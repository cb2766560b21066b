SELECT stock.* EXCLUDE (label), temperature_c, precipitation_mm,
    coalesce(departures, 0) AS prev_departures, coalesce(arrivals, 0) AS prev_arrivals, label
FROM {{ stock_features }} stock
LEFT JOIN {{ weather_by_hour }} weather
    ON weather.hour = date_trunc('hour', timezone('UTC', observed_at))
LEFT JOIN {{ current_stations }} station ON station.station_id = stock.station_id
LEFT JOIN {{ hourly_flow }} flow ON flow.station_id = short_name
    AND flow.hour = date_trunc('hour', timezone('America/New_York', observed_at - INTERVAL 1 HOUR))
