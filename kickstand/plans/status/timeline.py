"""Snapshot validity spans. Stations report only changes, so a snapshot is valid until the next."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lead,
    least,
    lit,
    pmod,
    sequence,
    unix_micros,
)

from kickstand.functions.clock import MINUTE
from kickstand.operators.sequences import explode_overlapping_slices
from kickstand.operators.temporal import SLICE_MICROS

# A station that has not reported for longer than this is considered offline, with unknown state.
MAX_REPORT_GAP = 20 * MINUTE


def is_empty() -> Column:
    """True if the station is installed and renting but has no bikes available."""
    return col("is_installed") & col("is_renting") & (col("num_bikes_available") <= 0)


def is_full() -> Column:
    """True if the station is installed and accepting returns but has no docks available."""
    return col("is_installed") & col("is_returning") & (col("num_docks_available") <= 0)


def count_decrease(previous: Column, current: Column) -> Column:
    """Return how much a count decreased, or zero if it did not or either value is null."""
    return greatest(previous.cast("bigint") - current, lit(0))


def bucket_by_time(
    snapshots: DataFrame, look_back: int = 0, look_ahead: int = 0
) -> tuple[DataFrame, WindowSpec]:
    """Explode snapshots into overlapping time buckets (`slice`), adding `at` in epoch microseconds.

    Returns the bucketed rows and a window partitioned by station and bucket, ordered by `at`.
    """
    timestamped = snapshots.withColumn("at", unix_micros("observed_at"))
    bucketed = explode_overlapping_slices(
        timestamped, "at", SLICE_MICROS, look_back, look_ahead
    )
    return bucketed, Window.partitionBy("station_id", "slice").orderBy("at")


def with_validity_spans(snapshots: DataFrame) -> DataFrame:
    """Add the `start` and `end` of the span during which each snapshot is valid."""
    bucketed, window = bucket_by_time(snapshots, look_ahead=MAX_REPORT_GAP)
    end = least(lead("at").over(window), col("at") + MAX_REPORT_GAP)
    spans = bucketed.withColumn("end", end).filter("own")
    return spans.select(*snapshots.columns, col("at").alias("start"), "end")


def split_spans(spans: DataFrame, step: int) -> DataFrame:
    """Split spans (`start`, `end`) at multiples of `step`, adding each step's start as `period`."""
    first_period = col("start") - pmod("start", lit(step))
    exploded = spans.withColumn(
        "period", explode(sequence(first_period, col("end") - 1, lit(step)))
    )
    clipped_bounds = {
        "start": greatest("start", "period"),
        "end": least("end", col("period") + step),
    }
    return exploded.withColumns(clipped_bounds)
