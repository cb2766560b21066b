SELECT * FROM {{ hourly_flow }} LEFT JOIN {{ weather_by_hour }} USING (hour)
