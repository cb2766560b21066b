"""Streaming job that maintains a table of each station's latest status."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first, col, desc, lit
from pyspark.sql.streaming import StreamingQuery

from kickstand import schemas
from kickstand.operators.ranking import first_per_key
from kickstand.sources.messages import decode_status
from kickstand.storage.table import TableSpec
from kickstand.storage.warehouse import Warehouse
from kickstand.streaming.runner import Pace, consume_in_batches

# `log_offset` is null for rows bootstrapped from the stored snapshots.
CURRENT_STATUS = TableSpec(
    "current_status", f"{schemas.REPORT_SCHEMA}, log_offset bigint", ("station_id",)
)


def get_latest_per_station(reports_df: DataFrame) -> DataFrame:
    """Return each station's latest report by event time, breaking ties by earliest arrival."""
    return first_per_key(
        reports_df, ["station_id"], [desc("observed_at"), asc_nulls_first("log_offset")]
    )


def maintain_current_status(
    warehouse: Warehouse,
    messages_df: DataFrame,
    snapshots_df: DataFrame,
    trigger: Pace = Pace(),
) -> StreamingQuery:
    """Bootstrap the table from `snapshots_df` on first run, then upsert the status topic into it.

    The upsert is idempotent and order-independent, so late reports and replays are safe.
    """
    table = warehouse.table(CURRENT_STATUS)
    if not table.exists():
        table.overwrite(
            get_latest_per_station(
                snapshots_df.withColumn("log_offset", lit(None).cast("bigint"))
            )
        )

    def process_batch(batch_df: DataFrame, _: str) -> None:
        existing_df = table.read()
        reports_df = (
            decode_status(batch_df)
            .filter(col("outcome") == "ok")
            .select(*table.schema.names)
        )
        table.write(get_latest_per_station(existing_df.union(reports_df)), existing_df)

    return consume_in_batches(
        messages_df, warehouse, "current_status", process_batch, trigger
    )
