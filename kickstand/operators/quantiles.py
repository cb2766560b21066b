"""Approximate and exact quantiles for groups too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, greatest, percentile_approx, when

from kickstand.functions.clock import floor_div
from kickstand.operators.sequences import cumulative_frame, with_running_total
from kickstand.operators.skew import lookup_join, get_rows_per_salt


def approx_quantiles(value_col: str, quantiles: Mapping[str, float]) -> list[Column]:
    """Return one aggregate per named quantile, all from one mergeable sketch (0.05% rank error)."""
    sketch = percentile_approx(value_col, list(quantiles.values()), 2000)
    return [
        sketch[index].cast("double").alias(name) for index, name in enumerate(quantiles)
    ]


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    bin_width: int,
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles of an integer column, one column per quantile.

    Spark's `percentile` holds every distinct value of a group in one task's memory. Instead, a
    first pass builds a histogram to find the bins containing the target ranks. A second pass ranks
    only the values in those bins, each of which has at most `bin_width` distinct values. Widely
    spread values produce many bins, so the histogram's running total is also computed in slices.
    """
    binned_df = df.dropna(subset=value_col).select(
        *keys, value_col, floor_div(value_col, bin_width).alias("bin")
    )
    target_ranks = {
        name: quantile * (col("total") - 1) for name, quantile in quantiles.items()
    }

    def contains_rank(rank: Column) -> Column:
        return (col("below") <= rank) & (rank < col("below") + col("count"))

    def value_at(rank: Column) -> Column:
        return F.max(when(contains_rank(rank), col(value_col)))

    bin_predicates = [
        contains_rank(round_fn(rank))
        for rank in target_ranks.values()
        for round_fn in (floor, ceil)
    ]
    target_bins_df = _build_histogram(binned_df, keys).filter(greatest(*bin_predicates))
    candidates_df = lookup_join(binned_df, target_bins_df.drop("count"), [*keys, "bin"])
    value_counts_df = candidates_df.groupBy(
        *keys, "bin", "total", "below", value_col
    ).count()
    ranked_df = value_counts_df.withColumn(
        "below", col("below") + _count_rows_below([*keys, "bin"], value_col)
    )

    def interpolate(rank: Column) -> Column:
        low = value_at(floor(rank))
        high = value_at(ceil(rank))
        return low + (rank - floor(rank)) * (high - low)

    quantile_exprs = [
        interpolate(rank).alias(name) for name, rank in target_ranks.items()
    ]
    return ranked_df.groupBy(*keys, "total").agg(*quantile_exprs).drop("total")


def _build_histogram(binned_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each bin's `count`, the number of rows `below` it and its group's `total`."""
    counts_df = binned_df.groupBy(*keys, "bin").count()
    totals_df = counts_df.groupBy(*keys).agg(F.sum("count").alias("total"))
    slice_id = floor_div("bin", get_rows_per_salt(binned_df.sparkSession))
    cumulative_df = with_running_total(
        counts_df, keys, slice_id, ["bin"], col("count"), "below"
    )
    return lookup_join(cumulative_df, totals_df, keys).withColumn(
        "below", col("below") - col("count")
    )


def _count_rows_below(keys: Sequence[str], order_col: str) -> Column:
    return F.sum("count").over(
        cumulative_frame(Window.partitionBy(*keys).orderBy(order_col))
    ) - col("count")
