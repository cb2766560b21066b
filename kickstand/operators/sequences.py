"""Skew-resistant window operations over a key's history, partitioned into time slices.

A window partitioned by key alone sorts all rows of a hot key in one task, so these windows are
partitioned by key and slice. Context from neighbouring slices is supplied either by replicating
rows near the slice boundaries or by joining one summary row per slice.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lag,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from kickstand.functions.clock import floor_div

Aggregate = Callable[[str], Column]


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return `window` framed from the first row through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return `window` framed over all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def explode_overlapping_slices(
    df: DataFrame,
    time_col: str,
    slice_size: int,
    look_back: int = 0,
    look_ahead: int = 0,
) -> DataFrame:
    """Replicate each row into every `slice` that covers it; `own` flags the copy in its own slice.

    A slice covers `look_back` before its start and `look_ahead` after its end. A window partitioned
    by key and slice is exact for `own` rows as long as its frame stays within those margins.
    """
    first_slice = floor_div(col(time_col) - look_ahead, slice_size)
    last_slice = floor_div(col(time_col) + look_back, slice_size)
    exploded_df = df.withColumn("slice", explode(sequence(first_slice, last_slice)))
    return exploded_df.withColumn(
        "own", col("slice") == floor_div(time_col, slice_size)
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    slice_of: Column,
    order: Sequence[Column | str],
    value: Column,
    name: str,
) -> DataFrame:
    """Add each key's running total of `value`. `slice_of` must be non-decreasing in `order`."""
    sliced_df = df.withColumn("_slice", slice_of)
    slice_keys = [*keys, "_slice"]
    totals_df = sliced_df.groupBy(*slice_keys).agg(F.sum(value).alias("_total"))
    preceding_total = F.sum("_total").over(
        preceding_frame(Window.partitionBy(*keys).orderBy("_slice"))
    )
    offsets_df = totals_df.select(
        *slice_keys, coalesce(preceding_total, lit(0)).alias("_carried")
    )
    local_total = F.sum(value).over(
        cumulative_frame(Window.partitionBy(*slice_keys).orderBy(*order))
    )
    joined_df = sliced_df.withColumn(name, local_total).join(offsets_df, slice_keys)
    return joined_df.withColumn(name, col(name) + col("_carried")).drop(
        "_slice", "_carried"
    )


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    slice_of: Column,
    order: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add a `previous` struct with `columns` from the key's preceding row, in any slice.

    The struct is null for a key's first row. `slice_of` must be non-decreasing in `order`.
    """
    sliced_df = df.withColumn("_slice", slice_of)
    slice_keys = [*keys, "_slice"]
    row_struct = struct(*columns)
    last_rows_df = sliced_df.groupBy(*slice_keys).agg(
        max_by(row_struct, struct(*order)).alias("_last")
    )
    prev_slice_last_row = lag("_last").over(Window.partitionBy(*keys).orderBy("_slice"))
    carryover_df = last_rows_df.select(
        *slice_keys, prev_slice_last_row.alias("_carried")
    )
    prev_in_slice = lag(row_struct).over(
        Window.partitionBy(*slice_keys).orderBy(*order)
    )
    joined_df = sliced_df.withColumn("previous", prev_in_slice).join(
        carryover_df, slice_keys
    )
    filled_df = joined_df.withColumn("previous", coalesce("previous", "_carried"))
    return filled_df.drop("_slice", "_carried")


def merge_spans(
    spans_df: DataFrame,
    keys: Sequence[str],
    max_gap: int,
    aggregations: Mapping[str, Aggregate],
) -> DataFrame:
    """Merge each key's spans (`start`, `end`) that overlap or are at most `max_gap` apart.

    One task sorts all spans of a key, so the number of spans per key must be bounded. For raw
    rows, use `merge_disjoint_spans`.
    """
    key_window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(preceding_frame(key_window))
    new_span_flag = when(col("start") <= prev_max_end + max_gap, 0).otherwise(1)
    numbered_df = spans_df.withColumn("_opens", new_span_flag).withColumn(
        "_span", F.sum("_opens").over(cumulative_frame(key_window))
    )
    merged_df = numbered_df.groupBy(*keys, "_span").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        *[agg_fn(name).alias(name) for name, agg_fn in aggregations.items()],
    )
    return merged_df.drop("_span")


def merge_disjoint_spans(
    spans_df: DataFrame,
    keys: Sequence[str],
    max_gap: int,
    slice_size: int,
    aggregations: Mapping[str, Aggregate],
) -> DataFrame:
    """Merge spans like `merge_spans`, for any number of non-overlapping spans per key.

    Spans are first merged within each slice. Only a slice's first and last merged spans can extend
    into another slice, so the final per-key merge handles at most two rows per slice.
    """
    slice_keys = [*keys, "_slice"]
    sliced_df = spans_df.withColumn("_slice", floor_div("start", slice_size))
    slice_spans_df = merge_spans(sliced_df, slice_keys, max_gap, aggregations)
    slice_window = Window.partitionBy(*slice_keys).orderBy("start")
    is_interior = (
        lag("start").over(slice_window).isNotNull()
        & lead("start").over(slice_window).isNotNull()
    )
    keyed_df = slice_spans_df.withColumn("_alone", when(is_interior, col("start")))
    return merge_spans(keyed_df, [*keys, "_alone"], max_gap, aggregations).drop(
        "_alone"
    )
