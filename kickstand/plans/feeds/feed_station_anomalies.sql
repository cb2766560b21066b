WITH seen AS MATERIALIZED (
    SELECT feed_id, poll_id, station_id, turn, lead(turn) OVER in_time AS next_turn,
        turn - lag(turn) OVER in_time - 1 AS missed,
        lag(tracked[3]) OVER in_time - tracked[3] AS back
    FROM {{ polled_records }}
    WINDOW in_time AS (PARTITION BY feed_id, station_id ORDER BY turn)
)
SELECT feed_id, poll_id, station_id, 'reappeared' AS anomaly, missed AS missed_polls,
    NULL::BIGINT AS seconds_back
FROM seen WHERE missed > 0
UNION ALL
SELECT feed_id, poll_id, station_id, 'backwards', NULL, back FROM seen WHERE back > 0
UNION ALL
SELECT poll.feed_id, poll.poll_id, station_id, 'vanished', NULL, NULL
FROM seen JOIN {{ good_polls }} poll ON poll.feed_id = seen.feed_id AND poll.turn = seen.turn + 1
WHERE next_turn IS DISTINCT FROM poll.turn
