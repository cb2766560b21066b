WITH records AS MATERIALIZED {{ polled_records }}
SELECT * FROM records this
WHERE NOT EXISTS (
    FROM records last
    WHERE last.feed_id = this.feed_id AND last.turn = this.turn - 1
        AND last.station_id = this.station_id AND last.tracked IS NOT DISTINCT FROM this.tracked
)
