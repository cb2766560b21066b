WITH listed AS (
    SELECT feed_id, poll_id, polled_at, turn, unnest(records) AS record,
        generate_subscripts(records, 1) AS record_no
    FROM {{ good_polls }}
), read AS (
    SELECT *, json_extract_string(record, '$.station_id') AS station_id, list_transform(
        json_extract(record, ['$.num_bikes_available', '$.num_docks_available', '$.last_reported']),
        lambda raw: if(
            try_cast(raw::VARCHAR AS DOUBLE) % 1 = 0, try_cast(raw::VARCHAR AS BIGINT), NULL
        )
    ) AS tracked
    FROM listed
)
FROM read
QUALIFY record_no = max(record_no) OVER (PARTITION BY poll_id, station_id)
