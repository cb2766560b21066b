"""Feed health checks: failed polls, station anomalies and stale responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
    try_divide,
    try_subtract,
    when,
    zeroifnull,
)

from kickstand.functions.clock import floor_div, seconds_between
from kickstand.operators.sequences import merge_disjoint_spans, with_previous_row
from kickstand.plans.feeds.changes import (
    POLL_ORDER,
    POLL_SEQUENCE_KEY,
    POLLS_PER_BUCKET,
    PollHistory,
    is_change,
)
from kickstand.scratch import materialize

# A feed is stale once it has served the same response for longer than this.
STALE_THRESHOLD_SECONDS = 300


def build_poll_log(history: PollHistory) -> DataFrame:
    """Return each poll's outcome and, on success, its fetched, published and vanished counts."""
    counts_per_poll = materialize(
        history.sightings()
        .groupBy(*POLL_SEQUENCE_KEY)
        .agg(
            count("*").alias("fetched"),
            count_if(is_change()).alias("published"),
            count_if(~col("stays")).alias("vanished"),
        )
    )
    vanished_counts = counts_per_poll.select(
        "feed_id", (col("turn") + 1).alias("turn"), "vanished"
    )
    is_ok = col("outcome") == "ok"
    count_columns = [
        when(is_ok, zeroifnull(name)).alias(name)
        for name in ("fetched", "published", "vanished")
    ]
    return (
        history.outcomes.join(
            counts_per_poll.drop("vanished"), POLL_SEQUENCE_KEY, "left"
        )
        .join(vanished_counts, POLL_SEQUENCE_KEY, "left")
        .select("poll_id", "feed_id", "outcome", *count_columns)
        .withColumn(
            "saved_share", try_divide(col("fetched") - col("published"), "fetched")
        )
    )


def detect_station_anomalies(history: PollHistory) -> DataFrame:
    """Detect stations that 'vanished' from a poll, 'reappeared', or whose clock ran 'backwards'."""
    absent_in_prev = isnull("before")
    absent_in_next = ~col("stays")
    reported = col("reported")
    prev_reported = col("before.last_reported")
    events = materialize(
        history.sightings()
        .withColumn("reported", col("now.last_reported"))
        .filter(absent_in_prev | absent_in_next | (reported < prev_reported))
        .drop("record", "now")
    )
    vanished = (
        events.filter(absent_in_next)
        .select("feed_id", (col("turn") + 1).alias("turn"), "station_id")
        .join(history.turns, POLL_SEQUENCE_KEY)
    )
    # When a station reappears, its previous event is its last observation before it vanished.
    with_previous = with_previous_row(
        events,
        keys=["feed_id", "station_id"],
        slice_of=floor_div("turn", history.turns_per_slice),
        order=["turn"],
        columns=["turn", "reported"],
    )
    last_reported = when(absent_in_prev, col("previous.reported")).otherwise(
        prev_reported
    )
    reappeared = _anomaly_struct(
        "reappeared", missed_polls=col("turn") - col("previous.turn") - 1
    )
    backwards = _anomaly_struct(
        "backwards", seconds_back=try_subtract(last_reported, reported)
    )
    return _explode_anomalies(vanished, _anomaly_struct("vanished")).union(
        _explode_anomalies(
            with_previous,
            when(absent_in_prev & isnotnull("previous"), reappeared),
            when(reported < last_reported, backwards),
        )
    )


def _anomaly_struct(
    anomaly_type: str,
    missed_polls: Column | None = None,
    seconds_back: Column | None = None,
) -> Column:
    return struct(
        lit(anomaly_type).alias("anomaly"),
        lit(missed_polls).cast("bigint").alias("missed_polls"),
        lit(seconds_back).cast("bigint").alias("seconds_back"),
    )


def _explode_anomalies(df: DataFrame, *anomalies: Column) -> DataFrame:
    """Return one row per poll, station and non-null anomaly."""
    non_null_anomalies = array_compact(array(*anomalies))
    return df.select("feed_id", "poll_id", "station_id", inline(non_null_anomalies))


def find_stuck_runs(polls: DataFrame) -> DataFrame:
    """Find runs of consecutive successful polls in which a feed returned an identical body."""
    spans = PollHistory(polls.withColumn("digest", sha2("body", 256))).turns.select(
        "feed_id",
        "digest",
        col("turn").alias("start"),
        (col("turn") + 1).alias("end"),
        struct(*POLL_ORDER).alias("first"),
        col("polled_at").alias("ended_at"),
    )
    aggregations = {"first": F.min, "ended_at": F.max}
    runs = merge_disjoint_spans(
        spans, ["feed_id", "digest"], 0, POLLS_PER_BUCKET, aggregations
    )
    return runs.select(
        "feed_id",
        col("first.poll_id").alias("first_poll_id"),
        col("first.polled_at").alias("started_at"),
        "ended_at",
        (col("end") - col("start")).alias("poll_count"),
        (
            seconds_between("first.polled_at", "ended_at") > STALE_THRESHOLD_SECONDS
        ).alias("too_stale"),
    ).filter(col("poll_count") > 1)


def find_outages(history: PollHistory) -> DataFrame:
    """Find runs of consecutive failed polls per feed; `recovered_at` is null for ongoing outages.

    Failed polls do not increment `turn`, so all polls in an outage share one value, and the
    successful poll with the next value marks the recovery.
    """
    outages = (
        history.outcomes.filter(col("outcome") != "ok")
        .groupBy("feed_id", (col("turn") + 1).alias("turn"))
        .agg(
            F.min(struct(*POLL_ORDER, "outcome")).alias("first"),
            count("*").alias("failed_polls"),
        )
    )
    return outages.join(history.turns, POLL_SEQUENCE_KEY, "left").select(
        "feed_id",
        col("first.poll_id").alias("first_poll_id"),
        col("first.outcome").alias("first_outcome"),
        col("first.polled_at").alias("started_at"),
        col("polled_at").alias("recovered_at"),
        "failed_polls",
    )
