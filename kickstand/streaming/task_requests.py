"""Streaming ingestion of task requests."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kickstand.plans.tasks.intake import REQUEST_ORDER, ingest_requests
from kickstand.storage.warehouse import Warehouse
from kickstand.streaming.runner import Pace, consume_in_batches


def consume_task_requests(
    warehouse: Warehouse, requests_df: DataFrame, trigger_config: Pace = Pace()
) -> StreamingQuery:
    """Create each requested task and its outbox event. Replaying a batch is idempotent."""

    def process_batch(batch_df: DataFrame, _: str) -> None:
        ingest_requests(warehouse, batch_df)

    return consume_in_batches(
        requests_df,
        warehouse,
        "task_requests",
        process_batch,
        trigger_config,
        REQUEST_ORDER,
    )
