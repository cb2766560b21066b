"""Change data capture (CDC) over full polls of the station feeds.

Each poll is compared with its feed's previous successful poll, not with a station's last known
state. A station that drops out and reappears is therefore republished, and a failed poll produces
no changes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lag, lead, max_by, struct, to_json, when

from kickstand.functions.clock import HOUR, floor_timestamp
from kickstand.operators.sequences import explode_overlapping_slices, with_running_total
from kickstand.scratch import materialize, materialize_as_parquet
from kickstand.sources.polls import (
    TRACKED_FIELDS,
    explode_station_records,
    with_outcome,
)

POLL_ORDER = ("polled_at", "poll_id")
POLL_SEQUENCE_KEY = ["feed_id", "turn"]

# Bounds the size of window partitions over a feed's polls, regardless of history length.
POLLS_PER_BUCKET = 10_000


class PollHistory:
    """Polls that are parsed, classified by outcome and materialized once for reuse.

    `outcomes` holds every poll without its body. Its `turn` column is a sequence number: the
    running count of the feed's successful polls, including the current one. `turns` holds only
    the successful polls.
    """

    def __init__(self, polls: DataFrame, turns_per_slice: int = POLLS_PER_BUCKET):
        self.polls = polls
        self.turns_per_slice = turns_per_slice
        self.parsed = materialize_as_parquet(with_outcome(polls).drop("body"))
        poll_metadata = self.parsed.drop("records")
        is_ok = col("outcome") == "ok"
        hour = floor_timestamp("polled_at", HOUR)
        self.outcomes = materialize(
            with_running_total(
                poll_metadata, ["feed_id"], hour, POLL_ORDER, is_ok.cast("int"), "turn"
            )
        )
        self.turns = self.outcomes.filter(is_ok)

    def sightings(self) -> DataFrame:
        """Return one row per successful poll and station, keeping the last of duplicate records.

        Along with the `record`, `now` holds its tracked fields and `before` holds those from the
        previous successful poll, or null if the station was absent. `stays` is true if the station
        is also present in the next successful poll.
        """
        # Records compress so well that Spark would broadcast them without this join hint.
        successful_polls = self.turns.select(*POLL_ORDER, *POLL_SEQUENCE_KEY).hint(
            "shuffle_hash"
        )
        records = explode_station_records(
            self.parsed.select("poll_id", "records").join(successful_polls, "poll_id")
        )
        bucketed = explode_overlapping_slices(
            records, "turn", self.turns_per_slice, look_back=1, look_ahead=1
        )

        window = Window.partitionBy("station_id", "feed_id", "slice").orderBy(
            "turn", "record_no"
        )
        poll_seq = col("turn")
        state = struct(*TRACKED_FIELDS)
        prev_seq = lag(poll_seq).over(window)
        next_seq = lead(poll_seq).over(window)
        lag_lead_columns = {
            "before": when(prev_seq == poll_seq - 1, lag(state).over(window)),
            "stays": next_seq.eqNullSafe(poll_seq + 1),
        }
        return (
            bucketed.withColumn("superseded", next_seq.eqNullSafe(poll_seq))
            .filter(~col("superseded"))
            .withColumns(lag_lead_columns)
            .filter("own")
            .select(
                *POLL_SEQUENCE_KEY,
                *POLL_ORDER,
                "station_id",
                "record",
                state.alias("now"),
                *lag_lead_columns,
            )
        )

    def changes(self) -> DataFrame:
        """Return the records to publish, with their poll, tracked fields and full JSON payload."""
        changed = self.sightings().filter(is_change())
        payload = to_json("record").alias("msg_value")
        return changed.select("feed_id", *POLL_ORDER, "station_id", "now.*", payload)

    def last_good_polls(self) -> DataFrame:
        """Return each feed's latest successful poll, the only state needed to resume later."""
        latest_poll_id = max_by("poll_id", "turn").alias("poll_id")
        return self.polls.join(
            self.turns.groupBy("feed_id").agg(latest_poll_id), "poll_id", "left_semi"
        )


def is_change() -> Column:
    """Match `PollHistory.sightings` rows where the station is new or a tracked field changed."""
    return ~col("now").eqNullSafe(col("before"))
