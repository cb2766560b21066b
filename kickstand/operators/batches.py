"""Process a backlog in ordered batches of bounded size."""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kickstand.functions.clock import floor_div
from kickstand.operators.ranking import SortOrder, with_global_row_number
from kickstand.scratch import new_scratch_path


def iter_batches(
    df: DataFrame, row_count: int, order: SortOrder, batch_size: int
) -> Iterator[DataFrame]:
    """Yield all `row_count` rows in consecutive batches of at most `batch_size` rows.

    Always yields at least one batch. If several are needed, the input is written once, partitioned
    by batch, so that each batch reads only its own rows.
    """
    if batch_size < 1:
        raise ValueError(f"batch size must be at least 1, not {batch_size}")
    if row_count <= batch_size:
        yield df
        return
    scratch_path = new_scratch_path(df.sparkSession, "backlog")
    numbered_df = with_global_row_number(df, order, "batch")
    batched_df = numbered_df.withColumn(
        "batch", floor_div(col("batch") - 1, batch_size)
    )
    batched_df.write.partitionBy("batch").parquet(scratch_path)
    for batch_index in range(math.ceil(row_count / batch_size)):
        yield df.sparkSession.read.schema(df.schema).parquet(
            f"{scratch_path}/batch={batch_index}"
        )
