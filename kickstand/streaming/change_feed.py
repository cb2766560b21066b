"""Change feed that publishes the stations whose status changed between consecutive polls."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, struct
from pyspark.sql.streaming import StreamingQuery

from kickstand import schemas
from kickstand.operators.frames import ensure_parallelism
from kickstand.operators.merge import find_new_rows
from kickstand.operators.skew import lookup_join
from kickstand.parallel import run_concurrently
from kickstand.plans.feeds.changes import POLL_ORDER, PollHistory
from kickstand.storage.table import TableSpec
from kickstand.storage.topics import MessageSink
from kickstand.storage.warehouse import Warehouse, partition_by_day
from kickstand.streaming.runner import Pace, consume_in_batches

# Header columns that a sink may store with each change message.
CHANGE_HEADERS_SCHEMA = """
    feed_id bigint, poll_id bigint,
    num_bikes_available bigint, num_docks_available bigint, last_reported bigint"""

LAST_GOOD_POLLS = TableSpec(
    "last_good_polls", schemas.TABLE_SCHEMAS["status_polls"], ("feed_id",)
)
POLL_OUTCOMES = TableSpec(
    "poll_outcomes",
    "poll_id bigint, feed_id bigint, polled_at timestamp, http_status int, outcome string",
    ("poll_id",),
    partition_by_day("polled_at"),
)


def publish_changes(
    warehouse: Warehouse, polls_df: DataFrame, sink: MessageSink, trigger: Pace = Pace()
) -> StreamingQuery:
    """Publish each changed station's full record to the status topic, keyed by station.

    Each feed's last good poll is persisted, so a restart resumes from it instead of republishing
    every station. Out-of-order polls are diffed only against each other, and the first one of each
    feed is published in full. This produces some duplicates, which consumers drop, but no loss.
    """
    state_table = warehouse.table(LAST_GOOD_POLLS)
    poll_log = warehouse.table(POLL_OUTCOMES)

    def send_changes(changes_df: DataFrame) -> None:
        sink.publish(_to_messages(changes_df), POLL_ORDER)

    def process_stale_polls(stale_df: DataFrame) -> None:
        if days := poll_log.partitions_of(stale_df):
            history = PollHistory(
                find_new_rows(poll_log.read(days), stale_df, ["poll_id"])
            )
            send_changes(history.changes())
            poll_log.insert_absent(history.outcomes)

    def process_batch(batch_df: DataFrame, _: str) -> None:
        previous_df = state_table.read()
        new_df, stale_df = _split_new_and_stale_polls(
            ensure_parallelism(batch_df, "poll_id"), previous_df
        )
        if state_table.exists():
            process_stale_polls(stale_df)
        history = PollHistory(new_df.unionByName(previous_df))
        *_, staged_state = run_concurrently(
            warehouse.spark,
            lambda: send_changes(
                history.changes().join(previous_df, "poll_id", "left_anti")
            ),
            lambda: poll_log.insert_absent(
                history.outcomes.join(previous_df, "poll_id", "left_anti")
            ),
            lambda: state_table.stage(history.last_good_polls()),
        )
        # Commit the state last, so a failure can publish a change twice but never lose one.
        state_table.publish(staged_state, previous_df)

    return consume_in_batches(
        polls_df, warehouse, "change_feed", process_batch, trigger, POLL_ORDER
    )


def _split_new_and_stale_polls(
    polls_df: DataFrame, previous_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split polls into those newer than their feed's poll in `previous_df`, and the rest."""
    high_water_marks_df = previous_df.select(
        "feed_id", struct(*POLL_ORDER).alias("mark")
    )
    joined_df = lookup_join(polls_df, high_water_marks_df, ["feed_id"], "left")
    is_newer = isnull("mark") | (struct(*POLL_ORDER) > col("mark"))
    return joined_df.filter(is_newer).drop("mark"), joined_df.filter(~is_newer).drop(
        "mark"
    )


def _to_messages(changes_df: DataFrame) -> DataFrame:
    return changes_df.withColumns(
        {
            "topic": lit(schemas.STATUS_TOPIC),
            "msg_key": col("station_id"),
            "logged_at": col("polled_at"),
        }
    )
