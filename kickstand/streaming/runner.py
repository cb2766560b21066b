"""Run a batch handler over a stream with `foreachBatch`."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kickstand.operators.batches import iter_batches
from kickstand.storage.files import Folder
from kickstand.storage.staging import retry_on_conflict
from kickstand.storage.warehouse import Warehouse

DEFAULT_BATCH_ROWS = 20_000_000


class Pace(NamedTuple):
    """Trigger interval and maximum batch size for a consumer.

    With `every` set (e.g. "5 seconds"), the query keeps running; otherwise the call blocks until
    all available input is processed. Rows beyond `batch_rows` go to the next batch, never dropped.
    """

    every: str | None = None
    batch_rows: int = DEFAULT_BATCH_ROWS


def consume_in_batches(
    stream_df: DataFrame,
    warehouse: Warehouse,
    checkpoint_name: str,
    handler: Callable[[DataFrame, str], None],
    trigger_config: Pace = Pace(),
    order_by: Sequence[str] = ("log_offset",),
) -> StreamingQuery:
    """Call `handler(batch_df, batch_id)` on size-limited batches of a stream.

    Input files may be unsorted and of any size, so each micro-batch is split by rows, in `order_by`
    order. Progress is checkpointed in the warehouse under `checkpoint_name` each time `handler`
    returns, so an interrupted batch is replayed with the same rows and ID.
    """
    checkpoint_path = warehouse.path("checkpoints", checkpoint_name)
    progress_dir = Folder(warehouse.spark, f"{checkpoint_path}/batches")

    def process_micro_batch(micro_batch_df: DataFrame, epoch_id: int) -> None:
        query_id = micro_batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if not progress_dir.exists(f"{epoch_id}.size"):
            progress_dir.create_text(f"{epoch_id}.size", str(trigger_config.batch_rows))
        batch_size = int(progress_dir.read_bytes(f"{epoch_id}.size"))
        row_count = micro_batch_df.count()
        for batch_num, batch_df in enumerate(
            iter_batches(micro_batch_df, row_count, order_by, batch_size), 1
        ):
            if not progress_dir.exists(f"{epoch_id}.{batch_num}"):
                retry_on_conflict(
                    partial(handler, batch_df, f"{query_id}/{epoch_id}.{batch_num}")
                )
                if batch_num * batch_size < row_count:
                    progress_dir.create_text(f"{epoch_id}.{batch_num}", "done")

    if trigger_config.batch_rows < 1:
        raise ValueError(
            f"a batch needs at least 1 row, not {trigger_config.batch_rows}"
        )
    writer = stream_df.writeStream.foreachBatch(process_micro_batch)
    writer = writer.option("checkpointLocation", checkpoint_path)
    if trigger_config.every:
        return writer.trigger(processingTime=trigger_config.every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
