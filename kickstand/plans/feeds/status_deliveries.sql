-- Every row of the status topic, decoded; the report columns mean nothing unless it is 'ok'.
WITH parsed AS (
    SELECT *, if(json_valid(msg_value), msg_value, NULL) AS record
    FROM topic_messages
    WHERE topic = 'station.status'
), read AS (
    SELECT *, try_cast(json_extract(record, '$.last_reported')::VARCHAR AS DOUBLE) AS reported,
        list_transform(json_extract(record, [
            '$.num_bikes_available', '$.num_bikes_disabled', '$.num_docks_available',
            '$.num_docks_disabled', '$.num_ebikes_available'
        ]), lambda raw: try_cast(coalesce(raw::VARCHAR, '0') AS DOUBLE)) AS numbers,
        list_transform(numbers, lambda n: if(n = floor(n), try_cast(n AS INT), NULL)) AS counts,
        list_transform(
            json_extract(record, ['$.is_installed', '$.is_renting', '$.is_returning']),
            lambda raw: coalesce(raw::VARCHAR, 'null') NOT IN ('null', 'false', '""', '[]', '{}')
                AND try_cast(raw::VARCHAR AS DOUBLE) IS DISTINCT FROM 0
        ) AS flags
    FROM parsed
)
SELECT log_offset, logged_at,
    CASE
        WHEN msg_value IS NULL THEN 'tombstone'
        WHEN json_type(record, '$.station_id') = 'VARCHAR' AND list_count(counts) = 5
            AND reported = floor(reported) AND reported BETWEEN 0 AND 253402300799 THEN 'ok'
        ELSE 'bad'
    END AS outcome,
    json_extract_string(record, '$.station_id') AS station_id,
    if(outcome = 'ok', reported, NULL)::BIGINT AS last_reported,
    make_timestamptz(last_reported * 1000000) AS observed_at,
    counts[1] AS num_bikes_available, counts[2] AS num_bikes_disabled,
    counts[3] AS num_docks_available, counts[4] AS num_docks_disabled,
    counts[5] AS num_ebikes_available,
    flags[1] AS is_installed, flags[2] AS is_renting, flags[3] AS is_returning
FROM read
