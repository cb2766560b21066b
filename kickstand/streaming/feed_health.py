"""Streaming counts of each feed's polls by outcome, for the feed availability dashboard panel."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when, window
from pyspark.sql.streaming import StreamingQuery

from kickstand.plans.feeds.changes import POLL_ORDER
from kickstand.scratch import cached
from kickstand.sources.polls import with_outcome
from kickstand.storage.table import TableSpec
from kickstand.storage.warehouse import Warehouse, partition_by_day
from kickstand.streaming.runner import Pace, consume_in_batches

HEALTH_WINDOW = "5 minutes"

FEED_HEALTH = TableSpec(
    "feed_health",
    """feed_id bigint, window_start timestamp, polls bigint, http_errors bigint,
    unreadable bigint, last_good_at timestamp""",
    ("feed_id", "window_start"),
    partition_by_day("window_start"),
)


def aggregate_health_windows(polls_df: DataFrame) -> DataFrame:
    """Aggregate poll counts, failure counts and the last good poll time per feed and window."""
    outcome = col("outcome")
    return (
        with_outcome(polls_df)
        .groupBy("feed_id", window("polled_at", HEALTH_WINDOW))
        .agg(
            col("window.start").alias("window_start"),
            count("*").alias("polls"),
            count_if(outcome == "http_error").alias("http_errors"),
            count_if(outcome.isin("bad_json", "bad_shape")).alias("unreadable"),
            F.max(when(outcome == "ok", col("polled_at"))).alias("last_good_at"),
        )
        .drop("window")
    )


def monitor_feed_health(
    warehouse: Warehouse, polls_df: DataFrame, trigger: Pace = Pace()
) -> StreamingQuery:
    """Merge each micro-batch's counts into the stored windows, however late or early its polls are.

    The batch id is committed together with the counts, so a replayed batch is not double-counted.
    """
    table = warehouse.table(FEED_HEALTH)
    sum_exprs = [
        F.sum(name).alias(name) for name in ("polls", "http_errors", "unreadable")
    ]

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        if table.notes().get("batch") == batch_id:
            return
        with cached(aggregate_health_windows(batch_df)) as counts_df:
            existing_df = table.read(table.partitions_of(counts_df))
            grouped = existing_df.unionByName(counts_df).groupBy(*FEED_HEALTH.key)
            merged_df = grouped.agg(
                *sum_exprs, F.max("last_good_at").alias("last_good_at")
            )
            table.write(merged_df, existing_df, batch=batch_id)

    return consume_in_batches(
        polls_df, warehouse, "feed_health", process_batch, trigger, POLL_ORDER
    )
