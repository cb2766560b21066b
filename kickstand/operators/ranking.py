"""Top-N selection, row numbering and running totals over a sort order."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from kickstand.scratch import materialize

SortOrder = Sequence[Column | str]

# Number of low bits `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    limit: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the first `limit` rows per key, numbered from 1 in `output_col`.

    Spark plans this pattern as a window group limit on both sides of the shuffle, so each map task
    emits at most `limit` rows per key, regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(output_col, row_number).filter(col(output_col) <= limit)


def first_per_key(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Deduplicate by key, keeping the first row in `order`. Rows are reduced before the shuffle."""
    return top_n_per_key(df, keys, order, 1, "_position").drop("_position")


def top_n_rows(
    df: DataFrame, order: SortOrder, limit: int, output_col: str = "position"
) -> DataFrame:
    """Return the first `limit` rows, numbered from 1. Each task keeps only its local top N."""
    top_df = df.orderBy(*order).limit(limit)
    return top_df.withColumn(output_col, F.row_number().over(Window.orderBy(*order)))


def row_index_in_partition() -> Column:
    """Return the zero-based index of each row within its partition."""
    return monotonically_increasing_id() % (1 << _ROW_BITS)


def with_global_row_number(
    df: DataFrame, order: SortOrder, output_col: str = "position"
) -> DataFrame:
    """Number rows from 1 in a total `order` without moving them to a single partition."""
    sorted_df = materialize(
        df.orderBy(*order).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    row_index = col(output_col) % (1 << _ROW_BITS)
    return sorted_df.withColumn(
        output_col,
        _sum_preceding_partitions(sorted_df, partition_id, lit(1)) + row_index + 1,
    )


def with_global_running_total(
    df: DataFrame, order: SortOrder, value: Column, output_col: str
) -> DataFrame:
    """Add the global running total of `value` in a total `order`, using range partitioning."""
    partitioned_df = materialize(
        df.repartitionByRange(*order).withColumn("_part", spark_partition_id())
    )
    local_total = F.sum(value).over(Window.partitionBy("_part").orderBy(*order))
    offset = _sum_preceding_partitions(partitioned_df, col("_part"), value)
    return partitioned_df.withColumn(output_col, offset + local_total).drop("_part")


def _sum_preceding_partitions(
    df: DataFrame, partition_id: Column, value: Column
) -> Column:
    """Sum `value` over all preceding partitions. Collects one total per partition to the driver."""
    totals = dict(df.groupBy(partition_id).agg(F.sum(value)).collect())
    ordered_totals = (totals.get(index, 0) for index in range(max(totals, default=0)))
    offsets = ", ".join(
        f"{offset}L" for offset in accumulate(ordered_totals, initial=0)
    )
    return get(expr(f"array({offsets})"), partition_id)
