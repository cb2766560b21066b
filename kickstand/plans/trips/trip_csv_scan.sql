SELECT * EXCLUDE (file_name) FROM {{ typed_trip_lines }}
