"""Deduplication, conflict detection and hot key detection for the status topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    every,
    isnotnull,
    max_by,
    min_by,
    some,
    struct,
    zeroifnull,
)

from kickstand.schemas import COUNT_COLUMNS, FLAG_COLUMNS, REPORT_COLUMNS, STATUS_TOPIC
from kickstand.scratch import materialize
from kickstand.sources.messages import decode_status

HOT_KEY_PERCENT = 2

_REPORT_KEY = ["station_id", "observed_at"]


def deduplicate_status_messages(messages: DataFrame) -> DataFrame:
    """Decode and deduplicate status messages. Rows with the same offset are duplicates."""
    return (
        decode_status(messages)
        .select("log_offset", "outcome", *REPORT_COLUMNS)
        .distinct()
    )


def find_conflicting_reports(messages: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Find report keys with conflicting payloads. The snapshots keep only the first version."""
    reports = deduplicate_status_messages(messages).filter(col("outcome") == "ok")
    payload = struct(*COUNT_COLUMNS, *FLAG_COLUMNS)
    versions = reports.groupBy(*_REPORT_KEY, *COUNT_COLUMNS, *FLAG_COLUMNS).agg(
        count("*").alias("messages"),
        F.min("log_offset").alias("first"),
        F.max("log_offset").alias("last"),
    )
    with_stored = versions.join(
        snapshots.select(*_REPORT_KEY, payload.alias("stored")), _REPORT_KEY, "left"
    )
    stored_only_count = zeroifnull(every(col("stored") != payload).cast("int"))
    first_bikes = min_by("num_bikes_available", "first")
    return (
        with_stored.groupBy(*_REPORT_KEY)
        .agg(
            F.sum("messages").alias("message_count"),
            (count("*") + stored_only_count).alias("versions"),
            some(isnotnull("stored")).alias("was_stored"),
            coalesce(F.max("stored.num_bikes_available"), first_bikes).alias(
                "kept_bikes"
            ),
            max_by("num_bikes_available", "last").alias("latest_bikes"),
        )
        .filter(col("versions") > 1)
    )


def find_hot_keys(
    messages: DataFrame, min_percent: float = HOT_KEY_PERCENT
) -> DataFrame:
    """Find keys that account for at least `min_percent` of the keyed status messages.

    Partial aggregation before the shuffle is most effective on hot keys, so exact counts are
    cheap enough.
    """
    keyed_messages = messages.filter(
        (col("topic") == STATUS_TOPIC) & isnotnull("msg_key")
    )
    counts = materialize(
        keyed_messages.groupBy("msg_key").agg(count("*").alias("estimated_messages"))
    )
    total = counts.agg(F.sum("estimated_messages")).scalar()
    with_total = counts.withColumn("total_messages", total)
    return with_total.filter(
        col("estimated_messages") * 100 >= col("total_messages") * min_percent
    )
