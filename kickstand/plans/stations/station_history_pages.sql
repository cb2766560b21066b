SELECT *, CASE WHEN page_no < max(page_no) OVER (PARTITION BY station_id)
    THEN translate(base64(encode(replace(strftime(
        timezone('UTC', min(observed_at) OVER (PARTITION BY station_id, page_no)),
        '%Y-%m-%dT%H:%M:%S.%f+00:00'
    ), '.000000', ''))), '+/', '-_')
END AS next_cursor
FROM (
    SELECT * EXCLUDE (last_reported, ingested_at),
        (row_number() OVER (PARTITION BY station_id ORDER BY observed_at DESC) + 49) // 50
            AS page_no
    FROM station_status_snapshots
    WHERE station_id IN (SELECT station_id FROM stations WHERE valid_to IS NULL)
)
